"""A document quality classifier trained with positive-unlabelled (PU) learning.

Trusted documents are the positives, and unlabelled text is a mixture of positives and negatives.
Given the class prior (the fraction of positives), the loss on negatives equals the loss on the
mixture minus the prior times the loss on positives. Training minimises this unbiased risk estimate
with a non-negativity correction (Kiryo et al., 2017).

The prior is estimated with a positive-versus-unlabelled classifier. Only positives score above a
high enough threshold, so the prior is the fraction of unlabelled documents above it divided by the
fraction of trusted documents above it (Garg et al., 2021). The features are surface-level text
statistics and apply to any script that separates words with spaces.
"""

import math
import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    stddev_pop,
    tanh,
    when,
    xxhash64,
)

from signalframe.llm.arrays import (
    flatten_bytes,
    list_sums,
    is_run_start,
    offsets_to_parent_indices,
)
from signalframe.llm.documents import doc_id, valid_utf8_text
from signalframe.llm.logistic import (
    MAX_MARGIN_CHANGE,
    MAX_NEWTON_ITERATIONS,
    fit_logistic,
    sigmoid,
)
from signalframe.llm.samples import sample_by_hash
from signalframe.llm.shuffles import saved
from signalframe.llm.tasks import with_computed_columns
from signalframe.llm.words import Words

# ASCII character classes. The fraction of a text in each class is a feature.
CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "line_breaks": "\n",
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+<=>@\\^_`{|}~[]",
}
WORD_FEATURES = (
    "log_words",
    "word_length",
    "short",
    "shouted",
    "wordless",
    "echoed",
    "distinct",
)
FEATURES = (*CHARACTER_CLASSES, *WORD_FEATURES)

# Smoothing term added to the denominator of character fractions to stabilise them on short texts.
PLAIN_BYTES = 50

SHORT_WORD_CHARS = 3
FEATURE_CLIP_LIMIT = 6.0
SCORE_BINS = 1000
PRIOR_RISK = 0.1

DESCENT_STEPS = 400
LEARNING_RATE = 0.05
REFINING_PASSES = 6
CONVERGENCE_TOLERANCE = 1e-3

# Divided by sqrt(number of positives), so it shrinks with the standard error of their mean.
WEIGHT_DECAY = 0.1

# Maps weights to the mean score over a dataset and its gradient.
MeanScoreFn = Callable[[np.ndarray], tuple[float, np.ndarray]]


@dataclass(frozen=True)
class QualityModel:
    """A linear model over standardised features, with the bias as its last weight."""

    means: list[float]
    spreads: list[float]
    weights: list[float]
    prior: float


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``quality`` score from 0 to 1, higher for texts that resemble the trusted documents.

    Only ``text`` is read, and rows are scored independently. Null texts and texts without words
    score 0, as does every row when the prior is 0. All other columns pass through.
    """

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        features, has_words = extract_text_features(texts)
        margins = _standardise(features, model.means, model.spreads) @ model.weights
        return [np.where(has_words & (model.prior > 0), sigmoid(margins), 0.0)]

    return with_computed_columns(
        docs, [valid_utf8_text()], score_batch, "quality double"
    )


def train_quality(
    docs: DataFrame, trusted_df: DataFrame, max_examples: int = 50_000
) -> QualityModel:
    """Fit a model using the documents whose ``doc_id`` is in ``trusted_df`` as positives.

    All documents with words form the unlabelled set, which determines the feature scaling, the
    prior and the unlabelled risk term. At most ``max_examples`` rows from each set are collected
    for an initial fit, which is then refined with Spark aggregations over all unlabelled rows. Null
    and duplicate ids in ``trusted_df`` are ignored. With no trusted documents, the prior is 0.
    """

    def compute_features(texts: pa.Array) -> list[np.ndarray]:
        features, has_words = extract_text_features(texts)
        return [*np.ascontiguousarray(features.T), has_words]

    ddl = ", ".join([*(f"{name} double" for name in FEATURES), "has_words boolean"])
    texts_df = docs.select(
        doc_id(), xxhash64("doc_id", valid_utf8_text()).alias("draw"), "text"
    )
    trusted_ids_df = (
        trusted_df.select(doc_id()).distinct().withColumn("is_trusted", lit(True))
    )
    features_df = with_computed_columns(
        texts_df, [valid_utf8_text()], compute_features, ddl, drop=["text"]
    )
    train_df = saved(
        features_df.filter("has_words").join(trusted_ids_df, "doc_id", "left")
    )

    row_count, trusted_count, means, stddevs = train_df.agg(
        count("*"),
        count("is_trusted"),
        array(*map(avg, FEATURES)),
        array(*[greatest(stddev_pop(name), lit(1e-3)) for name in FEATURES]),
    ).first()
    if not trusted_count:
        zeros = [0.0] * len(FEATURES)
        return QualityModel(zeros, [1.0] * len(FEATURES), [*zeros, 0.0], prior=0.0)

    train_df = train_df.withColumn("half", pmod("draw", lit(2)))

    def sample_folds(df: DataFrame) -> list[np.ndarray]:
        table = (
            sample_by_hash(df, "draw", max_examples).select(*FEATURES, "half").toArrow()
        )
        scaled = _standardise(np.column_stack(table.columns[:-1]), means, stddevs)
        return [scaled[table["half"].to_numpy() == fold] for fold in (0, 1)]

    # Score each fold with the other fold's classifier, since overfitting would bias the prior low.
    positives = sample_folds(train_df.filter("is_trusted"))
    unlabelled = sample_folds(train_df)
    fold_weights = list(map(_fit_balanced_logistic, positives, unlabelled))
    if row_count > max_examples:
        fold_weights = _fit_balanced_logistic_distributed(
            positives, train_df, means, stddevs, fold_weights
        )
    features = list(map(_standardise_column, FEATURES, means, stddevs))
    model0_score, model1_score = (_score_column(features, w) for w in fold_weights)
    out_of_fold_score = when(col("half") == 1, model0_score).otherwise(model1_score)
    prior = estimate_prior(train_df.withColumn("score", out_of_fold_score))
    positive_sample = np.vstack(positives)
    unlabelled_sample = np.vstack(unlabelled)
    weights = minimise_risk(
        positive_sample, unlabelled_sample, prior, sum(fold_weights) / 2
    )
    if row_count > max_examples:
        weights = _refine_weights(
            positive_sample,
            unlabelled_sample,
            _make_corpus_score_fn(train_df, means, stddevs),
            prior,
            weights,
        )
    return QualityModel(means, stddevs, weights.tolist(), prior)


def estimate_prior(scored_df: DataFrame) -> float:
    """Estimate the fraction of positives from a histogram of ``score`` and ``is_trusted``.

    Uses the score threshold whose ratio has the lowest upper confidence bound.
    """
    score_bin = floor(col("score") * SCORE_BINS)
    histogram_df = scored_df.groupBy(score_bin).agg(count("*"), count("is_trusted"))
    tail_counts = np.array(sorted(histogram_df.collect(), reverse=True))[:, 1:].cumsum(
        axis=0
    )
    totals = tail_counts[-1]
    unlabelled_fraction, trusted_fraction = (tail_counts / totals)[
        tail_counts[:, 1] > 0
    ].T
    margin = np.sqrt(math.log(4 / PRIOR_RISK) / (2 * totals)).sum()
    best_index = np.argmin((unlabelled_fraction + margin) / trusted_fraction)
    return min(
        float(unlabelled_fraction[best_index] / trusted_fraction[best_index]), 1.0
    )


def minimise_risk(
    positives: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    initial_weights: np.ndarray,
) -> np.ndarray:
    """Return the weights that minimise the non-negative PU risk under sigmoid loss, using Adam.

    A negative-class risk below zero indicates overfitting, so that step ascends this risk instead.
    """
    return _run_adam(
        positives,
        partial(_mean_score_and_gradient, unlabelled),
        prior,
        initial_weights,
        LEARNING_RATE,
    )


def _run_adam(
    positives: np.ndarray,
    unlabelled: MeanScoreFn,
    prior: float,
    initial_weights: np.ndarray,
    learning_rate: float,
) -> np.ndarray:
    weights = initial_weights.copy()
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, DESCENT_STEPS + 1):
        positive_score, positive_grad = _mean_score_and_gradient(positives, weights)
        unlabelled_score, unlabelled_grad = unlabelled(weights)
        negative_risk = unlabelled_score - prior * positive_score
        negative_grad = unlabelled_grad - prior * positive_grad
        gradient = (
            negative_grad - prior * positive_grad
            if negative_risk >= 0
            else -negative_grad
        )
        gradient[:-1] += WEIGHT_DECAY / math.sqrt(len(positives)) * weights[:-1]
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights -= learning_rate * (1 - step / DESCENT_STEPS) * direction
    return weights


def _refine_weights(
    positives: np.ndarray,
    sample: np.ndarray,
    corpus_score_fn: MeanScoreFn,
    prior: float,
    initial_weights: np.ndarray,
) -> np.ndarray:
    """Reduce the risk over the full corpus, with one corpus scan per Adam run.

    Each run optimises on ``sample`` with an SVRG-style correction for its difference from the
    corpus at the starting weights (Johnson and Zhang, 2013). If the corpus risk does not decrease,
    the run is retried with a lower learning rate.
    """

    def compute_risk(w: np.ndarray, unlabelled_score: float) -> float:
        positive_score = _mean_score_and_gradient(positives, w)[0]
        l2_penalty = WEIGHT_DECAY / math.sqrt(len(positives)) * (w[:-1] @ w[:-1]) / 2
        return (
            prior * (1 - positive_score)
            + abs(unlabelled_score - prior * positive_score)
            + l2_penalty
        )

    def estimate_corpus_score(w: np.ndarray) -> tuple[float, np.ndarray]:
        score, gradient = _mean_score_and_gradient(sample, w)
        return (
            score + score_correction + grad_correction @ (w - weights),
            gradient + grad_correction,
        )

    weights, corpus_stats, learning_rate = (
        initial_weights,
        corpus_score_fn(initial_weights),
        LEARNING_RATE,
    )
    for _ in range(REFINING_PASSES):
        score_correction, grad_correction = map(
            np.subtract, corpus_stats, _mean_score_and_gradient(sample, weights)
        )
        trial_weights = _run_adam(
            positives, estimate_corpus_score, prior, weights, learning_rate
        )
        trial_stats = corpus_score_fn(trial_weights)
        if compute_risk(trial_weights, trial_stats[0]) < compute_risk(
            weights, corpus_stats[0]
        ):
            weights, corpus_stats = trial_weights, trial_stats
        else:
            learning_rate = (
                min(
                    learning_rate, np.abs(trial_weights - weights).max() / DESCENT_STEPS
                )
                / 2
            )
    return weights


def _mean_score_and_gradient(
    rows: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    scores = sigmoid(rows @ weights)
    return scores.mean(), (scores * (1 - scores)) @ rows / len(rows)


def _make_corpus_score_fn(
    rows: DataFrame, means: list[float], stddevs: list[float]
) -> MeanScoreFn:
    scaled_df = rows.select(*map(_standardise_column, FEATURES, means, stddevs)).toDF(
        *FEATURES
    )
    sigmoid_grad = col("score") * (1 - col("score"))
    averages = [
        avg("score"),
        *(avg(sigmoid_grad * col(name)) for name in FEATURES),
        avg(sigmoid_grad),
    ]

    def compute_mean_score(weights: np.ndarray) -> tuple[float, np.ndarray]:
        scored_df = scaled_df.withColumn(
            "score", _score_column(list(map(col, FEATURES)), weights)
        )
        score, *gradient = scored_df.agg(*averages).first()
        return score, np.array(gradient)

    return compute_mean_score


def extract_text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one row of ``FEATURES`` per text, and a mask of texts that have words."""
    data, byte_offsets = flatten_bytes(texts)
    class_lookup = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(CHARACTER_CLASSES.values(), start=1):
        class_lookup[list(characters.encode())] = class_id
    byte_classes = class_lookup[data]
    match_indices = np.flatnonzero(byte_classes)
    smoothed_sizes = np.diff(byte_offsets) + PLAIN_BYTES
    class_fractions = [
        np.diff(
            np.searchsorted(
                match_indices[byte_classes[match_indices] == class_id], byte_offsets
            )
        )
        / smoothed_sizes
        for class_id in range(1, len(CHARACTER_CLASSES) + 1)
    ]

    words = Words.of(texts)
    vocabulary = words.spellings
    codes = words.codes
    text_indices = offsets_to_parent_indices(words.offsets)
    lengths = pc.utf8_length(pc.ascii_trim(vocabulary, string.punctuation)).to_numpy()[
        codes
    ]
    word_features = [
        lengths,
        lengths <= SHORT_WORD_CHARS,
        np.asarray(pc.utf8_is_upper(vocabulary))[codes] & (lengths > 1),
        lengths == 0,
        ~is_run_start(text_indices, codes),
        is_run_start(np.sort(text_indices << 32 | codes)),
    ]
    means = [
        list_sums(values, words.offsets) / words.counts.clip(1)
        for values in word_features
    ]
    return (
        np.column_stack([*class_fractions, np.log1p(words.counts), *means]),
        words.counts > 0,
    )


def _fit_balanced_logistic(positives: np.ndarray, unlabelled: np.ndarray) -> np.ndarray:
    """Fit a positive-versus-unlabelled logistic regression with balanced class weights."""
    counts = np.array([len(positives), len(unlabelled)])
    features = np.vstack([positives, unlabelled])
    labels = np.repeat([1, 0], counts)
    sample_weights = np.repeat(math.sqrt(len(positives)) / counts.clip(1), counts)
    return fit_logistic(features, labels, sample_weights, np.zeros(features.shape[1]))


def _fit_balanced_logistic_distributed(
    positives: list[np.ndarray],
    rows: DataFrame,
    means: list[float],
    stddevs: list[float],
    initial_weights: list[np.ndarray],
) -> list[np.ndarray]:
    """Fit each fold's balanced logistic model on all its rows, by Newton steps on Spark aggregates."""
    scaled_df = rows.withColumns(
        dict(zip(FEATURES, map(_standardise_column, FEATURES, means, stddevs)))
    )
    terms = [*FEATURES, "1"]
    fold_weights = list(initial_weights)
    upper_indices = np.triu_indices(len(terms))
    products = [f"score * {term}" for term in terms]
    products += [
        f"score * (1 - score) * {terms[i]} * {terms[j]}" for i, j in zip(*upper_indices)
    ]
    averages = [expr(f"avg({product})") for product in products]
    for _ in range(MAX_NEWTON_ITERATIONS):
        model0_score, model1_score = (
            _score_column(list(map(col, FEATURES)), w) for w in fold_weights
        )
        scored_df = scaled_df.withColumn(
            "score", when(col("half") == 0, model0_score).otherwise(model1_score)
        )
        margin_changes = []
        for fold, *moments in scored_df.groupBy("half").agg(*averages).collect():
            fold_positives = positives[fold]
            hessian = np.empty((len(terms), len(terms)))
            hessian[upper_indices] = hessian.T[upper_indices] = moments[len(terms) :]
            scores = sigmoid(fold_positives @ fold_weights[fold])
            sqrt_n = math.sqrt(len(fold_positives))
            gradient = sqrt_n * np.array(moments[: len(terms)]) + (
                scores - 1
            ) @ fold_positives / max(sqrt_n, 1)
            hessian = sqrt_n * hessian + (
                fold_positives.T * (scores * (1 - scores))
            ) @ fold_positives / max(sqrt_n, 1)
            step = np.linalg.solve(
                hessian + np.eye(len(terms)), gradient + fold_weights[fold]
            )
            margin_changes.append(FEATURE_CLIP_LIMIT * np.linalg.norm(step))
            fold_weights[fold] = fold_weights[fold] - step / max(
                margin_changes[-1] / MAX_MARGIN_CHANGE, 1
            )
        if max(margin_changes) < CONVERGENCE_TOLERANCE:
            break
    return fold_weights


def _standardise(
    features: np.ndarray, means: list[float], stddevs: list[float]
) -> np.ndarray:
    scaled = ((features - means) / stddevs).clip(
        -FEATURE_CLIP_LIMIT, FEATURE_CLIP_LIMIT
    )
    return np.column_stack([scaled, np.ones(len(scaled))])


def _standardise_column(name: str, mean: float, spread: float) -> Column:
    scaled = (col(name) - mean) / spread
    return least(greatest(scaled, lit(-FEATURE_CLIP_LIMIT)), lit(FEATURE_CLIP_LIMIT))


def _score_column(features: list[Column], weights: np.ndarray) -> Column:
    margin = lit(float(weights[-1]))
    for feature, weight in zip(features, weights.tolist()):
        margin += feature * weight
    return (1 + tanh(margin / 2)) / 2
