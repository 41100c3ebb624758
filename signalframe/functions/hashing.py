"""Content-based row ids and random values that are reproducible across retries and replays."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    cos,
    get,
    lit,
    log,
    sha2,
    shiftrightunsigned,
    size,
    sqrt,
    struct,
    to_json,
    unix_micros,
    xxhash64,
)

from signalframe.schemas import TableSpec

_DOUBLE_BITS = 53


def row_id(spec: TableSpec) -> Column:
    """Return the SHA-256 digest of a row's table name and natural key."""
    key_columns = [
        (
            unix_micros(name).alias(name)
            if spec.columns[name] == "timestamp"
            else col(name)
        )
        for name in spec.key
    ]
    return sha2(to_json(struct(lit(spec.name).alias("table"), *key_columns)), 256)


@dataclass(frozen=True)
class DeterministicRandom:
    """Pseudo-random numbers that depend only on a seed, a label and the ``identity`` columns.

    Unlike ``rand``, they do not depend on partitioning. Different labels give independent samples.
    """

    seed: int
    identity: Sequence[str]

    def uniform(self, label: str, low: float = 0.0, high: float = 1.0) -> Column:
        """Sample uniformly from ``[low, high)``."""
        hash_value = xxhash64(lit(self.seed), *self.identity, lit(label))
        fraction = shiftrightunsigned(hash_value, 64 - _DOUBLE_BITS) / float(
            2**_DOUBLE_BITS
        )
        return low + fraction * (high - low)

    def normal(self, label: str) -> Column:
        """Sample from the standard normal distribution using the Box-Muller transform."""
        radius = sqrt(-2 * log(1 - self.uniform(f"{label} radius")))
        return radius * cos(self.uniform(f"{label} angle", high=math.tau))

    def choice(self, label: str, options: Column) -> Column:
        """Select one array element uniformly at random."""
        return get(options, (self.uniform(label) * size(options)).cast("int"))
