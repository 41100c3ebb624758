import zlib
from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from tokenizers import Tokenizer

from signalframe.llm import queries, words
from signalframe.llm.perfect_hash import PerfectHash
from signalframe.llm.token_store import TokenStore, write_token_store
from signalframe.llm.tokenizing import DocumentTokenizer, vocabulary_path
from signalframe.session import session_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    in_order,
    generate_text,
    with_conflicting_columns,
)


def encode_with_reference_tokenizer(name, texts):
    tokenizer = Tokenizer.from_file(str(vocabulary_path(name)))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 2] for encoding in encodings]


@pytest.fixture(scope="module")
def tokenizer():
    return DocumentTokenizer.load(vocabulary_path(queries.WORD_VOCABULARY), 2)


@pytest.mark.parametrize("count", [0, 1, 2, 65, 50_000])
def test_perfect_hash_is_minimal_and_collision_free(count):
    keys = np.arange(count, dtype=np.uint64) * np.uint64(2**40)
    serialized = PerfectHash.build(keys).to_bytes()
    assert sorted(PerfectHash.from_bytes(serialized).slots(keys)) == list(range(count))
    assert 8 * len(serialized) < 4 * count + 1000


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.array([5, 6, 5], np.uint64))


@pytest.mark.parametrize("name", [queries.WORD_VOCABULARY, "byte_bpe_50k.json"])
def test_ids_match_reference_tokenizer_when_word_cache_overflows(monkeypatch, name):
    monkeypatch.setattr(words, "CACHE_SLOTS", 16)
    monkeypatch.setattr(words, "CACHE_BYTES", 9000)
    doc_tokenizer = DocumentTokenizer.load(vocabulary_path(name), 2)
    rng = Random(1)
    assert doc_tokenizer.is_word_based == (name == queries.WORD_VOCABULARY)
    encode = doc_tokenizer.start()
    char_texts = [f"{char} a{char}. {char}a's" for char in map(chr, range(0x500))]
    random_texts = [
        "".join(rng.choices("aSÉßİ\u0301 '.!<|>1", k=12)) for _ in range(3000)
    ]
    for texts in (
        [None],
        EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[::-1],
        char_texts,
        random_texts,
        EDGE_CASE_TEXTS,
    ):
        ids, offsets = encode(pa.array(texts, pa.string()))
        assert [
            part.tolist() for part in np.split(ids, offsets[1:-1])
        ] == encode_with_reference_tokenizer(name, texts)


def test_multi_shard_store_round_trips(spark, tmp_path, tokenizer):
    rng = Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 60_000),
        *(generate_text(rng, 9) for _ in range(200)),
    ]
    keys = sorted(
        [-(2**63), 2**63 - 1, *rng.sample(range(-999, 999, 2), len(texts) - 2)]
    )
    rows = [
        *zip(keys, texts),
        (keys[3], texts[3]),
        (keys[3], "the later text"),
        (None, "no key"),
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_store(
            with_conflicting_columns(documents(spark, rows)), tokenizer, tmp_path
        )
    store = TokenStore.open(str(tmp_path))
    expected = encode_with_reference_tokenizer(queries.WORD_VOCABULARY, texts)

    offsets = accumulate(map(len, expected), initial=0)
    assert in_order(store.fetch(store.keys(spark)).collect()) == list(
        zip(keys, offsets, expected)
    )
    assert [store.get(key).tolist() for key in keys] == expected
    assert all(store.get(missing_key) is None for missing_key in range(-200, 200, 2))
    lookup_keys = documents(spark, [(keys[5], ""), (keys[5], ""), (0, ""), (None, "")])
    assert [row.ids for row in store.fetch(lookup_keys).collect()] == [expected[5]]

    assert len(store.shards) > 1
    raw = b"".join(
        (tmp_path / f"{shard.name}.ids").read_bytes() for shard in store.shards
    )
    assert np.frombuffer(raw, "<u2").tolist() == sum(expected, [])


def test_ignores_files_from_failed_task_attempts(spark, tmp_path, tokenizer):
    class FailOnceTokenizer(DocumentTokenizer):
        def start(self):
            def encode(texts, base_encode=super().start()):
                if TaskContext.get().attemptNumber() == 0:
                    raise RuntimeError("lost on purpose")
                return base_encode(texts)

            return encode

    docs = documents(spark, [(1, "one"), (2, "two")])
    store = write_token_store(
        docs, FailOnceTokenizer(**vars(tokenizer)), tmp_path / "a store"
    )
    assert len(list(Path(tmp_path).rglob("*.ids"))) > len(store.shards)
    assert [store.get(2).tolist()] == encode_with_reference_tokenizer(
        queries.WORD_VOCABULARY, ["two"]
    )


def test_empty_table_writes_empty_store_that_cannot_be_overwritten(
    spark, tmp_path, tokenizer
):
    store = write_token_store(documents(spark, []), tokenizer, tmp_path)
    assert store.get(1) is None and store.fetch(store.keys(spark)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, []), tokenizer, tmp_path)


def test_query_matches_reference_checksums_on_sample(spark, sample_dir):
    table = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    ids = encode_with_reference_tokenizer(queries.WORD_VOCABULARY, table["text"])
    checksums = [zlib.crc32(np.array(token_ids, "<u4")) for token_ids in ids]
    expected = zip(
        table["doc_id"], accumulate(map(len, ids), initial=0), map(len, ids), checksums
    )
    assert in_order(
        queries.token_store_round_trip(spark, sample_dir).collect()
    ) == list(expected)
