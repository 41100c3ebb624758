"""Tunable settings: detection thresholds, time ranges and LLM call limits."""

from dataclasses import dataclass
from datetime import timedelta

# Mean latency SLAs in milliseconds, used when a job is not given an SLA table.
DEFAULT_SLAS = {"checkout": 300.0, "payments": 400.0, "search": 150.0}

# HTTP status codes at or above this value count as errors.
MIN_ERROR_STATUS = 400

ALLOWED_LATENESS = timedelta(minutes=2)
RETENTION = timedelta(days=7)

# Maximum clock skew by which a live event's timestamp may exceed its arrival time. Any more would
# advance the watermark past the current windows.
MAX_CLOCK_LEAD = ALLOWED_LATENESS

# Maximum number and age of the anomalies summarized in one narrator pass.
NARRATION_PASS_SIZE = 5
NARRATION_LOOKBACK = timedelta(minutes=10)


@dataclass(frozen=True)
class Rules:
    """Thresholds for the two detection rules.

    An error surge is an error rate above ``error_multiplier`` times the service's baseline
    (``fallback_error_rate`` if it has none). A latency spike is a mean latency above
    ``latency_multiplier`` times the service's SLA (``default_sla_ms`` if it has none).
    Neither rule fires on a one-minute window with fewer than ``min_requests`` requests.

    The baseline covers the last ``baseline_lookback``, excluding the most recent ``baseline_gap``
    so that a new fault does not contaminate the baseline it is compared against. Each detector
    pass evaluates the last ``pass_lookback``.
    """

    error_multiplier: float = 3.0
    fallback_error_rate: float = 0.05
    latency_multiplier: float = 2.0
    default_sla_ms: float = 200.0
    min_requests: int = 10
    high_factor: float = 1.5
    critical_factor: float = 2.0
    baseline_lookback: timedelta = timedelta(hours=1)
    baseline_gap: timedelta = timedelta(minutes=5)
    pass_lookback: timedelta = timedelta(minutes=5)

    def __post_init__(self) -> None:
        if self.error_multiplier < 1:
            raise ValueError(
                "error_multiplier below 1 would flag a service at its own baseline"
            )
        if not timedelta(minutes=1) <= self.baseline_gap < self.baseline_lookback:
            raise ValueError(
                "baseline_gap must lie between one minute and baseline_lookback"
            )
        if self.pass_lookback > self.baseline_gap:
            raise ValueError(
                "pass_lookback beyond baseline_gap would judge minutes by themselves"
            )


@dataclass(frozen=True)
class CallPolicy:
    """Concurrency, retry and rate limits for LLM calls.

    ``concurrency`` limits concurrent calls across the cluster; ``None`` uses every core.
    ``attempts`` limits the calls per anomaly in one run; ``None`` retries until the model responds
    or its replies are exhausted. Each worker sleeps for ``pause_seconds`` between calls.
    """

    concurrency: int | None = 4
    attempts: int | None = 1
    pause_seconds: float = 2.0

    def __post_init__(self) -> None:
        if any(
            limit is not None and limit < 1
            for limit in (self.concurrency, self.attempts)
        ):
            raise ValueError("concurrency and attempts must be at least 1")


DEFAULT_RULES = Rules()
LIVE_POLICY = CallPolicy()
BACKLOG_POLICY = CallPolicy(attempts=3)
