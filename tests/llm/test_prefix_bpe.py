import unicodedata
from copy import copy
from hashlib import sha256
from random import Random

import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from signalframe.llm import prefix_bpe, queries, words
from signalframe.llm.prefix_bpe import (
    SPLIT_PATTERN,
    PrefixBpe,
    apply_edits,
    decode_ids,
    encode_texts,
    with_prefix_tables,
)
from signalframe.llm.tokenizing import vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    in_order,
    generate_text,
    with_conflicting_columns,
)

FRAGMENTS = [*"aab  \n\t'sl1.é日😀", "'ll", "the", "tion", " "]
TEXTS = st.text(max_size=30) | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map(
    "".join
)


@pytest.fixture(scope="module")
def bpe():
    return PrefixBpe.load(vocabulary_path(queries.BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def library(bpe):
    ranks = {
        token_bytes: token_id for token_id, token_bytes in enumerate(bpe.spellings)
    }
    options = {"pat_str": SPLIT_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding("test", **options).encode_ordinary


@settings(max_examples=500, deadline=None, database=None)
@given(
    text=TEXTS,
    replacement=TEXTS,
    bounds=st.lists(st.integers(0, 60), min_size=2, max_size=2),
)
def test_encoding_and_editing_match_tiktoken(bpe, library, text, replacement, bounds):
    start, end = sorted(min(bound, len(text)) for bound in bounds)
    edited = text[:start] + replacement + text[end:]
    table = bpe.edited_table(text, bpe.table(text), start, end, replacement)
    assert bpe.encode([text]).to_pylist() == [library(text)]
    assert table == bpe.table(edited) and bpe.ids_of(table) == library(edited)


def test_assigned_unicode_characters_match_tiktoken(bpe, library):
    characters = map(chr, [*range(0xD800), *range(0xE000, 0x34000, 3)])
    text = "".join(
        f"{char}'s" for char in characters if unicodedata.category(char) != "Cn"
    )
    assert bpe.encode([text]).to_pylist() == [library(text)]


def test_edit_recomputes_only_nearby_bytes(bpe, monkeypatch):
    text = generate_text(Random(3), 2000) + "x" * 5000
    table = bpe.table(text)
    recomputed_bytes = []
    extend = PrefixBpe.extend

    def extend_spy(self, prefix_table, piece):
        recomputed_bytes.append(len(piece) - len(prefix_table))
        return extend(self, prefix_table, piece)

    monkeypatch.setattr(PrefixBpe, "extend", extend_spy)
    bpe.edited_table(text, table, len(text), len(text), "yz")
    assert sum(recomputed_bytes) == 2
    bpe.edited_table(text, table, 500, 503, "new words")
    assert sum(recomputed_bytes) < 30


def test_cache_overflow_does_not_change_token_ids(bpe, library, monkeypatch):
    monkeypatch.setattr(prefix_bpe, "CACHED_PAIRS", 7)
    monkeypatch.setattr(words, "CACHE_BYTES", 500)
    monkeypatch.setattr(words, "CACHE_SLOTS", 13)
    small_cache_bpe = copy(bpe)
    for text in (generate_text(Random(seed), 40) for seed in range(30)):
        assert small_cache_bpe.encode([text]).to_pylist() == [library(text)]


def test_rejects_vocabulary_with_missing_bytes_or_invalid_merges():
    single_bytes = {bytes([byte]): byte for byte in range(256)}
    with pytest.raises(ValueError, match="256"):
        PrefixBpe({b"a": 0})
    with pytest.raises(ValueError, match="not a merge"):
        PrefixBpe({**single_bytes, b"abc": 256})


def test_edge_case_rows_round_trip(spark, bpe, library):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(Random(4), 200_000)]),
        (None, "x"),
        (3, "one"),
    ]
    decoded = decode_ids(
        encode_texts(with_conflicting_columns(documents(spark, rows)), bpe), bpe
    )
    expected = [
        (doc_id, library(text or ""), (text or "").encode()) for doc_id, text in rows
    ]
    assert in_order(decoded.select("doc_id", "ids", "decoded").collect()) == in_order(
        expected
    )
    assert_conflicting_columns_preserved(decoded)
    assert decode_ids(encode_texts(documents(spark, []), bpe), bpe).isEmpty()


def test_null_and_unknown_ids_decode_to_null(spark, bpe):
    df = spark.createDataFrame(
        [(None,), ([1, None],), ([-1],), ([10**6],)], "ids array<int>"
    )
    assert [row.decoded for row in decode_ids(df, bpe).collect()] == [None] * 4


def test_apply_edits_updates_text_prefix_table_and_ids(spark, bpe, library):
    edits = spark.createDataFrame(
        [
            (0, None, None, "ing"),
            (1, 4, 8, "quite"),
            (2, -5, 4, None),
            (3, 9, None, "é"),
        ],
        "doc_id bigint, edit_start int, edit_end int, replacement string",
    )
    docs = documents(
        spark, [(0, "walk"), (1, "the slow fox"), (2, "the end"), (3, None)]
    )
    actual = apply_edits(with_prefix_tables(docs, bpe).join(edits, "doc_id"), bpe)
    texts = ["walking", "the quite fox", "end", "é"]
    expected = [
        (doc_id, text, bpe.table(text), library(text))
        for doc_id, text in enumerate(texts)
    ]
    assert in_order(actual.collect()) == expected


def test_query_matches_reference_digests_on_sample(spark, sample_dir, library):
    def compute_digests(row):
        ids = library(row["text"])
        hash_inputs = ",".join(map(str, ids)), row["text"]
        return (
            row["doc_id"],
            len(ids),
            *(sha256(text.encode()).hexdigest() for text in hash_inputs),
        )

    expected = map(
        compute_digests, pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    )
    assert in_order(queries.bpe_round_trip(spark, sample_dir).collect()) == in_order(
        expected
    )
