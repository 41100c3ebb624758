import math
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from signalframe.llm import queries
from signalframe.llm.string_kernel import DECAY, MAX_SPAN, LandmarkKernel
from signalframe.llm.toxicity import drop_toxic, score_toxicity
from signalframe.llm.toxicity_training import train_toxicity_model, train_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    in_order,
    generate_text,
    with_conflicting_columns,
)

# Synthetic test data: insults to train on, and deliberately obfuscated variants of them.
INSULTS = ["blockhead", "nitwit", "dunce"]
OBFUSCATED_INSULTS = [
    *"Block-Head! blockxhead nitwiit n.i.t.w.i.t du*nce nit8wit".split(),
    "d u n c e",
]


@pytest.fixture(scope="module")
def model():
    rng = Random(19)
    clean = [(generate_text(rng, 9), 0) for _ in range(300)]
    toxic = [
        (f"{generate_text(rng, 5)} {insult} {generate_text(rng, 3)}", 1)
        for insult in INSULTS * 30
    ]
    return train_toxicity_model([*clean, *toxic, ("", 1)], landmark_count=32)


def brute_force_kernel(left, right):
    def extract_features(word):
        weights = Counter()
        for positions in combinations(range(len(word) + 2), 3):
            if (span := positions[2] - positions[0] + 1) <= MAX_SPAN:
                weights["".join(f" {word} "[i] for i in positions)] += DECAY ** (
                    span - 3
                )
        return weights

    left_features = extract_features(left)
    right_features = extract_features(right)
    norm_product = math.hypot(*left_features.values()) * math.hypot(
        *right_features.values()
    )
    return (
        sum(left_features[key] * right_features[key] for key in left_features)
        / (norm_product or 1)
    ) ** 2


def test_kernel_and_nystrom_features_match_brute_force():
    landmarks = ["dunce", "dunces", "aaaa", "é"]
    words = ["duxnce", "", "aaaaaaaa", "é", "😀dun"]
    kernel = LandmarkKernel(landmarks)
    expected = [
        [brute_force_kernel(word, landmark) for landmark in landmarks] for word in words
    ]
    assert np.allclose(kernel.matrix(words), expected)
    word_features, landmark_features = (
        kernel.matrix(terms) @ kernel.nystrom_map() for terms in (words, landmarks)
    )
    assert np.allclose(word_features @ landmark_features.T, expected)


def test_detects_obfuscated_insults_and_insults_at_end_of_long_text(spark, model):
    rng = Random(20)
    texts = [
        f"{generate_text(rng, 20)}.\n{generate_text(rng, 4)} {word} so."
        for word in OBFUSCATED_INSULTS
    ]
    texts.append(f"{generate_text(rng, 200_000)}. You dunce.")
    scored = score_toxicity(documents(spark, list(enumerate(texts))), model)
    actual = in_order(scored.select("doc_id", "toxicity", "worst_sentence").collect())
    assert [doc_id for doc_id, score, _ in actual if score < 0.5] == []
    assert actual[-1][2] == "you dunce"


def test_edge_case_rows_are_retained_and_texts_without_words_score_zero(spark, model):
    clean = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(Random(21), 5000)]),
        (3, "one"),
        (None, "fine"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*clean, (3, "nitwit"), (None, "dunce")])
    )
    filtered = drop_toxic(docs.withColumn("toxicity", lit(9)), model).where(
        "toxicity = 9"
    )
    assert in_order(filtered.select("doc_id", "text").collect()) == in_order(clean)
    assert_conflicting_columns_preserved(filtered)
    blank_scores = score_toxicity(documents(spark, clean[:3]), model)
    assert [row.toxicity for row in blank_scores.collect()] == [0, 0, 0]


@pytest.mark.parametrize(
    "labels", [[], [(3, 1), (4, 1)], [(3, 0), (3, 1), (4, None), (None, 1)]]
)
def test_classifies_all_documents_as_clean_with_insufficient_labels(spark, labels):
    docs = documents(spark, list(enumerate(EDGE_CASE_TEXTS)))
    model = train_toxicity(
        docs, spark.createDataFrame(labels, "doc_id bigint, toxic int")
    )
    assert drop_toxic(docs, model).count() == len(EDGE_CASE_TEXTS)


def test_learns_insults_from_few_toxic_documents(spark):
    rng = Random(28)
    texts = [
        f"{generate_text(rng, 9)}. {generate_text(rng, 4)} {insult}."
        for insult in INSULTS * 3
    ]
    texts += [f"{generate_text(rng, 9)}. {generate_text(rng, 5)}." for _ in range(60)]
    labels = [(doc_id, int(doc_id < 9)) for doc_id in range(len(texts))]
    docs = documents(spark, list(enumerate(texts)))
    model = train_toxicity(
        docs, spark.createDataFrame(labels, "doc_id bigint, toxic int")
    )
    assert set(INSULTS) <= set(model.landmarks)
    unseen = [f"{generate_text(rng, 6)} {word}." for word in [*INSULTS, *["so"] * 20]]
    filtered = drop_toxic(documents(spark, list(enumerate(unseen))), model)
    assert sorted(row.doc_id for row in filtered.collect()) == list(
        range(len(INSULTS), len(unseen))
    )


def test_query_is_accurate_on_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path
):
    labels = queries.read_table(spark, sample_dir, "labels")
    scores = queries.toxicity_scores(spark, sample_dir)
    predictions = scores.join(labels, "doc_id").where("held_out").toPandas()
    assert (predictions.predicted == predictions.toxic).mean() >= 0.97

    flipped_label = expr("if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    labels.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    rerun_scores = queries.toxicity_scores(spark, str(tmp_path))
    assert in_order(rerun_scores.collect()) == in_order(scores.collect())
