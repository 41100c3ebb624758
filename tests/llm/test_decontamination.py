from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from signalframe.llm import queries
from signalframe.llm.arrays import lengths_to_offsets
from signalframe.llm.decontamination import (
    LeakRules,
    lcs_length,
    drop_contaminated,
    max_ordered_run_terms,
    find_leaks,
    build_position_masks,
)
from signalframe.llm.latent_space import Passages, fit_term_vectors
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    in_order,
    generate_text,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string, answer string"
SEQUENCES = st.lists(st.integers(0, 4), max_size=80)


def make_passages(texts):
    return Passages.of(
        np.concatenate(texts).astype(np.uint16),
        lengths_to_offsets(list(map(len, texts))),
    )


def count_matrix(passages, vocab_size):
    counts = np.array(
        [np.bincount(row, minlength=vocab_size) for row in passages.sorted_terms()]
    )
    return counts * (np.arange(vocab_size) > 0)


@settings(deadline=None, database=None)
@given(SEQUENCES, SEQUENCES)
def test_lcs_length_matches_dynamic_programming(left, right):
    row = [0] * (len(right) + 1)
    for left_term in left:
        prev_row, row = row, [0]
        for i, right_term in enumerate(right):
            row.append(
                prev_row[i] + 1
                if left_term == right_term
                else max(row[-1], prev_row[i + 1])
            )
    assert lcs_length(build_position_masks(left), len(left), right) == row[-1]


@settings(deadline=None, database=None)
@given(SEQUENCES, SEQUENCES)
def test_max_ordered_run_terms_matches_brute_force(item, text):
    def is_subsequence(run):
        remaining = iter(item)
        return all(term in remaining for term in run)

    runs = [text[start:end] for end in range(len(text) + 1) for start in range(end + 1)]
    assert max_ordered_run_terms(build_position_masks(item), text) == max(
        map(len, map(set, filter(is_subsequence, runs)))
    )


def test_sparse_products_match_dense_products():
    rng = np.random.default_rng(15)
    passages = make_passages(
        [rng.zipf(1.5, size) % 50 for size in (0, 1, 16, 33, 900, 0)]
    )
    counts = count_matrix(passages, 60)
    term_vectors = rng.random((60, 3))
    passage_vectors = rng.random((len(counts), 3))
    term_vectors[0] = 0
    assert np.allclose(passages.times(term_vectors), counts @ term_vectors)
    assert np.allclose(
        passages.transposed_times(passage_vectors, 60), counts.T @ passage_vectors
    )
    assert passages.frequencies(60).tolist() == [
        len(counts),
        *(counts > 0).sum(axis=0)[1:],
    ]


def test_cooccurring_terms_have_similar_vectors(spark):
    rng = np.random.default_rng(16)
    texts = [1 + 40 * (i % 3) + rng.integers(0, 40, 64) for i in range(300)]
    corpus = spark.createDataFrame(
        [(bytes(term_ids.astype("<u2")),) for term_ids in texts], "terms binary"
    )
    vectors = fit_term_vectors(corpus, make_passages(texts[:30]), 121, rank=3)[1:]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    assert np.allclose(
        vectors @ vectors.T, np.kron(np.eye(3), np.ones((40, 40))), atol=0.1
    )


@pytest.mark.parametrize(
    "rules", [LeakRules(), LeakRules(batch_chars=30_000)], ids=["one", "many"]
)
def test_detects_copies_and_paraphrases_but_not_fragments(spark, rules):
    rng = Random(17)
    items = [
        generate_text(rng, rng.randint(15, 90), 50_000).split() for _ in range(200)
    ]

    def paraphrase_question(words):
        return [
            f"other{i}" if i % 4 == 1 else word for i, word in enumerate(words[:-4])
        ]

    variants = {
        "copy": lambda words: [f"{word.title()}," for word in words],
        "paraphrase": lambda words: [*paraphrase_question(words), "so", *words[-4:]],
        "excerpt": lambda words: [*words[:12], *words[14:22]],
        "without the answer": paraphrase_question,
        "fragment": lambda words: words[-6:],
        "shuffled": lambda words: rng.sample(words, len(words)),
    }
    cases = [
        (item_id, variant) for item_id in range(len(items)) for variant in variants
    ]
    texts = [
        f"{generate_text(rng, rng.randrange(99))} {' '.join(variants[variant](items[item_id]))} end"
        for item_id, variant in cases
    ]
    benchmark = spark.createDataFrame(
        [(i, " ".join(words), None) for i, words in enumerate(items)], ITEMS_SCHEMA
    )
    leaks = find_leaks(
        documents(spark, list(enumerate(texts))), benchmark, rules
    ).collect()
    assert all(cases[leak.doc_id][0] == leak.item_id for leak in leaks)
    detected_variants = [cases[leak.doc_id][1] for leak in leaks]
    assert detected_variants.count("copy") == len(items)
    assert detected_variants.count("paraphrase") >= 0.95 * len(items)
    assert detected_variants.count("excerpt") >= 0.95 * len(items)
    assert set(detected_variants) == {"copy", "paraphrase", "excerpt"}


def test_detects_all_embedded_short_copies_and_excerpts_in_full_batch(spark):
    rng = Random(26)
    items, total_chars = [], 0
    while total_chars < LeakRules().batch_chars:
        num_words = rng.randint(30, 90) if len(items) % 2 else rng.randint(8, 15)
        items.append(generate_text(rng, num_words, 10_000))
        total_chars += len(items[-1])

    texts = {}
    for item_id, words in enumerate(map(str.split, items[:600])):
        if item_id % 2:
            start = rng.randrange(len(words) - 12)
            words = words[start : start + rng.randint(10, 13)]
        if item_id % 2 == 0 or len(set(words)) >= LeakRules().partial_words:
            prefix, suffix = (
                generate_text(rng, rng.randrange(60), 10_000) for _ in range(2)
            )
            texts[item_id] = " ".join([prefix, *words, suffix])
    benchmark = spark.createDataFrame(
        [(item_id, text, None) for item_id, text in enumerate(items)], ITEMS_SCHEMA
    )
    leaks = find_leaks(documents(spark, list(texts.items())), benchmark).collect()
    detected_count = sum(leak.doc_id == leak.item_id for leak in leaks)
    expected_count = len(texts)
    assert detected_count == expected_count


def test_short_items_require_full_match_including_answer(spark):
    # The questions and answers are synthetic test data.
    items = [
        (1, "Who founded Vellin?", "Ada Orm"),
        (2, "the saa ends in lake orm", None),
    ]
    items += [(3, "Vellinite?", "a mineral"), (4, "quiz", None)]
    cases = [
        ("A quiz: who founded Vellin? Ada Orm, of course.", 1),
        ("WHO FOUNDED VELLIN\nAnswer: Ada Orm", 1),
        ("They say that the Saa ends in Lake Orm.", 2),
        ("Vellinite: a mineral", 3),
        ("Who founded Vellin? Nobody knows.", None),
        ("Who really founded Vellin? Ada Orm", None),
        (f"Who founded Vellin? {generate_text(Random(27), 99)} Ada Orm", None),
        ("The Saa ends in", None),
        ("Lake Orm is deep.", None),
    ]
    docs = documents(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)], partitions=1
    )
    with pytest.warns(UserWarning, match="Skipped 1 benchmark items"):
        leaks = find_leaks(docs, spark.createDataFrame(items, ITEMS_SCHEMA)).select(
            "doc_id", "item_id"
        )
        expected = [
            (doc_id, item_id) for doc_id, (_, item_id) in enumerate(cases) if item_id
        ]
        assert in_order(leaks.collect()) == expected


def test_handles_edge_case_rows_and_explicit_answer(spark):
    question = "which river runs through the old town of vellin and ends in lake orm"
    paraphrase = "which stream runs across the old city of vellin and stops in lake orm"
    items = [(1, question, "The Saa")] * 2 + [
        (2, None, None),
        (None, "", "x"),
        (3, "one", None),
    ]
    long_text = f"{generate_text(Random(18), 300_000)} {question}"
    clean = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, paraphrase),
        (None, "plain"),
        (52, "same id"),
    ]
    contaminated = [
        (None, question),
        (51, f"{paraphrase}? The Saa!"),
        (52, long_text),
        (52, long_text),
    ]
    docs = with_conflicting_columns(documents(spark, clean + contaminated))
    result_df = drop_contaminated(docs, spark.createDataFrame(items, ITEMS_SCHEMA))
    assert in_order(result_df.select("doc_id", "text").collect()) == in_order(clean)
    assert_conflicting_columns_preserved(result_df)
    assert find_leaks(docs, spark.createDataFrame([], ITEMS_SCHEMA)).isEmpty()
    assert find_leaks(
        documents(spark, []), spark.createDataFrame(items, ITEMS_SCHEMA)
    ).isEmpty()


def test_benchmark_leaks_matches_substring_search_on_sample(spark, sample_dir):
    items = pq.read_table(f"{sample_dir}/benchmark.parquet").to_pylist()
    expected = [
        (
            doc["doc_id"],
            [item["item_id"] for item in items if item["text"] in doc["text"]],
        )
        for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    ]
    result_df = queries.benchmark_leaks(spark, sample_dir).select(
        "doc_id", "item_ids", "contaminated"
    )
    assert in_order(result_df.collect()) == [
        (doc_id, ids, bool(ids)) for doc_id, ids in sorted(expected)
    ]
