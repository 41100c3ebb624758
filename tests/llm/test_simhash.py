from itertools import combinations
from random import Random

import pyarrow.parquet as pq
import pytest
import xxhash

from signalframe.llm import queries
from signalframe.llm.simhash import (
    block_masks,
    drop_near_duplicates,
    near_duplicate_groups,
    find_spanning_edges,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    in_order,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def fingerprint(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def groups(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return components


def group_near_duplicates(fingerprints):
    return groups(
        fingerprints,
        [(a, b) for a, b in combinations(fingerprints, 2) if (a ^ b).bit_count() <= 4],
    )


def brute_force_simhash_groups(rows):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    components = group_near_duplicates({simhash for _, simhash in fingerprints})

    def get_min_doc_id(simhash):
        ids = [
            doc_id
            for doc_id, other in fingerprints
            if other in components[simhash] and doc_id is not None
        ]
        return min(ids, default=None)

    return in_order(
        (doc_id, simhash, get_min_doc_id(simhash)) for doc_id, simhash in fingerprints
    )


@pytest.mark.parametrize("count", [0, 10**7, 10**11])
def test_fingerprints_at_hamming_distance_four_match_on_some_mask(count):
    masks, rng = block_masks(count, 4), Random(8)
    for _ in range(2000):
        difference = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & difference for mask in masks)


def test_skewed_buckets_preserve_components_with_few_edges(spark):
    rng = Random(9)
    centre = rng.getrandbits(63)
    chain = [rng.getrandbits(63)]
    for distance in [4, 4, 4, 5] * 10:
        chain.append(
            chain[-1] ^ sum(1 << bit for bit in rng.sample(range(63), distance))
        )
    dense = {centre ^ flips for flips in range(512)}
    fingerprints = {*chain, *dense, *(centre ^ rng.getrandbits(26) for _ in range(900))}
    df = spark.createDataFrame(
        [(simhash,) for simhash in fingerprints], "fingerprint bigint"
    )
    edges = find_spanning_edges(df, tile_rows=40).collect()
    assert groups(fingerprints, edges) == group_near_duplicates(fingerprints)
    assert (
        len(edges)
        < sum((a ^ b).bit_count() <= 4 for a, b in combinations(dense, 2)) / 4
    )


def test_deduplicates_edge_case_rows_and_near_duplicates(spark):
    rng = Random(10)
    long_text = generate_text(rng, 30_000)
    variants = [
        long_text,
        long_text.upper(),
        long_text + " more",
        "new " + long_text[50:],
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *variants]),
        (3, "one"),
        (3, "other"),
        (None, "ONE"),
        (None, "x"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    expected = brute_force_simhash_groups(rows)
    actual = near_duplicate_groups(docs).collect()
    assert (
        in_order((doc_id, simhash % 2**64, group) for doc_id, simhash, group in actual)
        == expected
    )

    deduplicated = drop_near_duplicates(docs)
    expected_rows = [
        rows[0],
        *rows[3 : len(EDGE_CASE_TEXTS) + 1],
        (3, "other"),
        (None, "x"),
    ]
    assert in_order(deduplicated.select("doc_id", "text").collect()) == in_order(
        expected_rows
    )
    assert_conflicting_columns_preserved(deduplicated)
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_query_matches_brute_force_on_sample(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    expected = brute_force_simhash_groups(zip(table["doc_id"], table["text"]))
    actual = in_order(queries.simhash_components(spark, sample_dir).collect())
    assert actual == [
        (doc_id, f"{simhash:016x}", group) for doc_id, simhash, group in expected
    ]
