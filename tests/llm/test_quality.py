from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, xxhash64

from signalframe.llm import queries
from signalframe.llm.logistic import sigmoid
from signalframe.llm.quality import minimise_risk, score_quality, train_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    in_order,
    generate_text,
    with_conflicting_columns,
)

# Synthetic corruptions that turn prose into low-quality text.
TEXT_CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(word for word in text.split()[:9] for _ in range(12)),
]


def ids(spark, doc_ids):
    return spark.createDataFrame([(doc_id,) for doc_id in doc_ids], "doc_id bigint")


@pytest.mark.parametrize("good_count", [1500, 2400])
def test_estimates_prior_and_detects_low_quality_without_negative_labels(
    spark, good_count
):
    rng = Random(22)
    texts = [generate_text(rng, rng.randint(30, 200)) for _ in range(3000)]
    texts[good_count:] = [
        rng.choice(TEXT_CORRUPTIONS)(text) for text in texts[good_count:]
    ]
    docs = documents(spark, list(enumerate(texts)))
    model = train_quality(docs, ids(spark, [*range(600), 1, None]), max_examples=2500)
    assert model.prior == pytest.approx(good_count / 3000, abs=0.03)
    scores = in_order(score_quality(docs, model).select("doc_id", "quality").collect())
    assert (
        np.mean(
            [(score >= 0.7) == (doc_id < good_count) for doc_id, score in scores[600:]]
        )
        >= 0.97
    )


def test_learns_corruption_missing_from_driver_sample_from_full_corpus(spark):
    rng = Random(29)
    texts = [generate_text(rng, rng.randint(30, 200)) for _ in range(1500)]
    texts[900:] = [
        TEXT_CORRUPTIONS[i % 2 * 2](text) for i, text in enumerate(texts[900:])
    ]
    hashed_docs = documents(spark, list(enumerate(texts))).withColumn(
        "draw", xxhash64("*")
    )
    is_repetitive = (col("doc_id") >= 900) & (col("doc_id") % 2 == 1)
    # Training collects the rows with the lowest hashes, so no repetitive document is sampled.
    docs = hashed_docs.where(~is_repetitive | (xxhash64("draw") > 0))
    model = train_quality(docs, ids(spark, range(300)), max_examples=300)
    accepted = score_quality(docs, model).where("quality >= 0.7")
    assert accepted.where(is_repetitive).count() == 0
    assert accepted.where("doc_id < 900").count() >= 0.97 * 900


def test_negative_class_risk_stays_non_negative():
    rng = np.random.default_rng(23)
    positives = rng.normal(size=(20, 200))
    unlabelled = rng.normal(size=(40, 200))
    weights = minimise_risk(positives, unlabelled, 0.5, np.zeros(200))
    assert (
        sigmoid(unlabelled @ weights).mean() - 0.5 * sigmoid(positives @ weights).mean()
        > -0.05
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(Random(24), 200_000)]),
        (3, "one"),
        (None, "no id"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    scored = score_quality(docs, train_quality(docs, ids(spark, [0, 4])))
    scores = in_order(scored.select("doc_id", "quality").collect())
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert scores[1:4] == [(0, 0), (1, 0), (2, 0)] and scores[4] == scores[5]
    assert_conflicting_columns_preserved(scored)


def test_scores_zero_without_trusted_documents(spark):
    model = train_quality(documents(spark, []), ids(spark, [1]))
    assert (
        score_quality(documents(spark, [(1, "Some text.")]), model).first().quality == 0
    )


def test_query_is_accurate_on_held_out_labels(spark, sample_dir):
    labels = queries.read_table(spark, sample_dir, "labels")
    predictions = (
        queries.quality_scores(spark, sample_dir).join(labels, "doc_id").toPandas()
    )
    assert (predictions.predicted == predictions.quality)[
        predictions.held_out
    ].mean() >= 0.95
