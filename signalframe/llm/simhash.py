"""SimHash near-duplicate detection with pigeonhole blocking (Manku et al., 2007).

Fingerprints are split into more blocks than the maximum Hamming distance, so a near-duplicate pair
differs in at most that many blocks and matches in the rest. Distinct fingerprints are bucketed by
each combination of matching blocks, and Hamming distances are verified within each bucket. Tasks
emit only a spanning forest of their edges, which preserves connectivity without materializing
every pair in a large cluster of near-duplicates.
"""

import math
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from signalframe.llm.arrays import (
    to_list_array,
    value_lengths,
    lengths_to_offsets,
    is_run_start,
    offsets_to_parent_indices,
    concat_ranges,
)
from signalframe.llm.documents import (
    DOC_KEY,
    pack_rows,
    doc_id,
    key_columns,
    unpack_rows,
    text_or_empty,
)
from signalframe.llm.shuffles import salted_left_join, saved
from signalframe.llm.tasks import with_computed_columns
from signalframe.llm.words import split_words
from signalframe.operators.graph import connected_components
from signalframe.operators.joins import join_on_skewed_key
from signalframe.session import get_shuffle_partitions

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4

TILE_ROWS = 1024

# Shuffling one row takes about as long as comparing this many pairs of fingerprints.
PAIRS_PER_ROW = 100


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Replace ``text`` with its 64-bit SimHash ``fingerprint``, stored as a ``bigint``.

    ASCII letters are lowercased, and each shingle of ``shingle_words`` space-joined words is hashed
    with XXH64. A bit is set if it is set in more than half of the hashes. Shorter text forms a
    single shingle, and null text or text without words has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> list[np.ndarray]:
        return [_majority_bits(*_shingle_hashes(texts, shingle_words))]

    return with_computed_columns(
        docs,
        [text_or_empty()],
        compute_fingerprints,
        "fingerprint bigint",
        drop=["text"],
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicates.

    Fingerprints are connected if they differ in at most ``max_distance`` bits. ``component_id`` is
    the smallest ``doc_id`` in the connected component, and is null only if all its ids are null.
    Rows that share an id are still matched by text only. Other columns are ignored.
    """
    members_df = _assign_groups(docs, shingle_words, max_distance)
    component_ids_df = members_df.groupBy("group").agg(
        F.min("doc_id").alias("component_id")
    )
    return salted_left_join(members_df, component_ids_df, "group", DOC_KEY).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group, the one with the smallest ``doc_id``, with all columns."""
    members_df = _assign_groups(docs, shingle_words, max_distance)
    canonical_keys_df = (
        members_df.groupBy("group")
        .agg(F.min(struct(*DOC_KEY)).alias("first"))
        .select("first.*")
    )
    row_number = F.row_number().over(Window.partitionBy(*DOC_KEY).orderBy(*DOC_KEY))
    deduplicated_df = (
        pack_rows(docs).withColumn("copy", row_number).filter(col("copy") == 1)
    )
    return unpack_rows(deduplicated_df.join(canonical_keys_df, DOC_KEY, "left_semi"))


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return ``source``/``target`` edges with the same connectivity as all near-duplicate pairs.

    A bucket with more than ``tile_rows`` fingerprints is hashed into sub-buckets (``lanes``) of
    about that size. Each pair of lanes is compared in its own tile, so no task holds an entire
    skewed bucket.
    """
    distinct_df = saved(fingerprints.select("fingerprint").distinct())
    masks = lit(block_masks(distinct_df.count(), max_distance)).cast("array<bigint>")
    bucket = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask"))).alias(
        "bucket"
    )
    bucketed_df = distinct_df.withColumn("mask", explode(masks)).select(
        bucket, "fingerprint"
    )
    skewed_buckets_df = (
        bucketed_df.groupBy("bucket")
        .agg(ceil(count("*") / tile_rows).alias("lanes"))
        .filter(col("lanes") > 1)
    )
    lane_count = coalesce("lanes", lit(1))
    lane = pmod(xxhash64("fingerprint"), lane_count)
    other_lane = col("other_lane")
    tile = xxhash64("bucket", least(lane, other_lane), greatest(lane, other_lane))
    return (
        join_on_skewed_key(
            bucketed_df, skewed_buckets_df, ["bucket"], "fingerprint", "left"
        )
        .withColumn("other_lane", explode(sequence(lit(0), lane_count - 1)))
        .filter((lane_count == 1) | (lane != other_lane))
        .select(tile.alias("tile"), "fingerprint")
        .repartition(get_shuffle_partitions(fingerprints.sparkSession), "tile")
        .sortWithinPartitions("tile")
        .mapInArrow(
            lambda batches: _iter_tile_edges(batches, max_distance),
            "source bigint, target bigint",
        )
    )


def block_masks(fingerprint_count: int, max_distance: int) -> list[int]:
    """Return bit masks such that fingerprints within ``max_distance`` match under at least one.

    More blocks mean more masks but smaller buckets. The block count is chosen to minimize the
    estimated cost for ``fingerprint_count`` and does not affect which pairs are found.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")

    def estimate_cost(num_blocks: int) -> float:
        bucket_size = fingerprint_count / 2 ** (
            BITS * (num_blocks - max_distance) / num_blocks
        )
        return math.comb(num_blocks, max_distance) * (PAIRS_PER_ROW + bucket_size)

    block_count = min(range(max_distance + 1, BITS + 1), key=estimate_cost)
    blocks = [
        sum(1 << bit for bit in range(first_bit, BITS, block_count))
        for first_bit in range(block_count)
    ]
    masks = [
        sum(matching_blocks)
        for matching_blocks in combinations(blocks, block_count - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's key, id, fingerprint and a ``group`` label shared by near-duplicates."""
    fingerprints_df = saved(
        with_fingerprint(docs.select(*key_columns(), doc_id(), "text"), shingle_words)
    )
    components_df = connected_components(
        find_spanning_edges(fingerprints_df, max_distance)
    )
    labels_df = saved(
        components_df.select(col("node").alias("fingerprint"), "component")
    )
    labelled_df = salted_left_join(fingerprints_df, labels_df, "fingerprint", DOC_KEY)
    return saved(labelled_df.withColumn("group", coalesce("component", "fingerprint")))


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    words, offsets = split_words(pc.ascii_lower(texts))
    joined = (
        pc.binary_join(to_list_array(words, offsets[[0, -1]]), " ")[0]
        .as_buffer()
        .to_pybytes()
    )
    word_starts = lengths_to_offsets(value_lengths(words) + 1)
    word_counts = np.diff(offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    first_words = concat_ranges(offsets[:-1], shingle_counts)
    ends = (
        word_starts[
            np.minimum(first_words + shingle_words, offsets[1:].repeat(shingle_counts))
        ]
        - 1
    )
    shingles = map(
        joined.__getitem__, map(slice, word_starts[first_words].data, ends.data)
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(ends)
    )
    return hashes, lengths_to_offsets(shingle_counts)


def _majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the bitwise majority of each row's hashes, counting bits via per-byte histograms."""
    hash_counts = np.diff(offsets)
    bin_offsets = 256 * offsets_to_parent_indices(offsets)
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(hash_counts)).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    is_set = 2 * np.hstack(bit_counts) > hash_counts[:, None]
    return np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel()


def _iter_tile_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges from rows sorted by tile, buffering the last tile since it may span batches."""
    tiles = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        tiles = np.append(tiles, batch["tile"].to_numpy())
        fingerprints = np.append(fingerprints, batch["fingerprint"].to_numpy())
        last_tile_start = np.searchsorted(tiles, tiles[-1])
        yield _build_spanning_forest(
            tiles[:last_tile_start], fingerprints[:last_tile_start], max_distance
        )
        tiles = tiles[last_tile_start:]
        fingerprints = fingerprints[last_tile_start:]
    yield _build_spanning_forest(tiles, fingerprints, max_distance)


def _build_spanning_forest(
    tiles: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Return a spanning forest of the near-duplicate pairs within each tile.

    Each row is compared with the rows at offsets 1, 2, ... in its tile, vectorized across tiles.
    """
    nodes, row_to_node = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    unsigned = fingerprints.view(np.uint64)
    is_tile_end = np.roll(is_run_start(tiles), -1)
    rows = np.flatnonzero(~is_tile_end)
    offset = 1
    pending_edges = np.empty((2, 0), np.int64)
    while len(rows):
        matches = rows[
            np.bitwise_count(unsigned[rows] ^ unsigned[rows + offset]) <= max_distance
        ]
        edges = roots[row_to_node[[matches, matches + offset]]]
        pending_edges = np.hstack([pending_edges, edges[:, edges[0] != edges[1]]])
        rows = rows[~is_tile_end[rows + offset]]
        offset = offset + 1
        if not len(rows) or pending_edges.shape[1] > len(nodes):
            roots = _union_roots(roots, pending_edges)
            pending_edges = pending_edges[:, :0]
    children = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch(
        {"source": nodes[children], "target": nodes[roots[children]]}
    )


def _union_roots(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return each node's root after adding ``edges``, by min-root union and path compression."""
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return roots
