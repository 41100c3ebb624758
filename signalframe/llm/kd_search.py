"""Exact top-k inner-product search with a KD-tree per shard.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size, and each
task searches one shard's tree for one block. Each query first searches a single home shard. Its kth
score there is then used as a lower bound to prune bounding boxes in the remaining shards.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from signalframe.llm.arrays import value_lengths
from signalframe.llm.shuffles import saved
from signalframe.session import get_shuffle_partitions

MAX_SCORE = 2**63 - 1
NO_SCORE = -(2**63)
MAX_EXACT_DOUBLE_INT = 2.0**53

_MATCHES_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantize(embedding: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``. Return null if any is null or non-finite."""
    doubles = embedding.cast("array<double>")
    is_finite = forall(doubles, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(doubles, lambda x: floor(x * scale)))


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    skip_own_id: bool = False,
    shard_rows: int = 8192,
    block_rows: int = 4096,
    leaf_rows: int = 128,
) -> DataFrame:
    """Return up to ``k`` top-scoring vectors per query as (query_id, rank, vec_id, score).

    ``vectors`` has ``vec_id``, ``queries`` has ``query_id``, and both have an integer array column
    ``vector``. Ties go to the smaller ``vec_id``. Rows with a null id, vector or component are
    dropped, and ids are deduplicated by keeping the smallest vector. Shorter vectors are
    zero-padded, and scores that overflow 64 bits are clamped. Other columns are ignored.
    """
    points, valid_queries = saved(_select_valid_vectors(vectors, "vec_id")), saved(
        _select_valid_vectors(queries, "query_id")
    )
    num_shards = max(math.ceil(points.count() / shard_rows), 1)
    num_blocks = max(math.ceil(valid_queries.count() / block_rows), 1)
    points = points.withColumn("shard", _hash_bucket("shard", num_shards))
    valid_queries = valid_queries.withColumn("home", _hash_bucket("home", num_shards))

    def search_cell(cell: pa.Table) -> pa.Table:
        return _search_cell(cell, k, skip_own_id, leaf_rows)

    def search_shards(routed_queries: DataFrame, blocks_per_shard: int) -> DataFrame:
        routed_queries = routed_queries.select(
            "id", "vector", "shard", "floor", _hash_bucket("block", blocks_per_shard)
        )
        return (
            points.withColumn("block", _explode_range(blocks_per_shard))
            .unionByName(routed_queries, allowMissingColumns=True)
            .repartition(get_shuffle_partitions(vectors.sparkSession), "shard", "block")
            .groupBy("shard", "block")
            .applyInArrow(search_cell, _MATCHES_SCHEMA)
        )

    home_queries = valid_queries.withColumns(
        {"shard": col("home"), "floor": lit(NO_SCORE)}
    )
    home_matches = saved(
        search_shards(home_queries, math.ceil(num_blocks / num_shards))
    )
    kth_score = when(F.count("*") == k, F.min("score")).alias("kth")
    lower_bounds = home_matches.groupBy(col("query_id").alias("id")).agg(kth_score)
    fanout_queries = (
        valid_queries.join(lower_bounds, "id", "left")
        .withColumns(
            {
                "floor": coalesce("kth", lit(NO_SCORE)),
                "shard": _explode_range(num_shards),
            }
        )
        .filter(col("shard") != col("home"))
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        home_matches.unionByName(search_shards(fanout_queries, num_blocks))
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


class KdTree:
    """A complete binary tree in heap order, split at the median of each node's widest axis."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_rows: int):
        depth = max(math.ceil(math.log2(len(ids) / max(leaf_rows, 2))), 0)
        self.first_leaf = 2**depth - 1
        rows_by_node = [np.arange(len(ids))]
        for node in range(self.first_leaf):
            node_points = points[rows_by_node[node]]
            axis = np.ptp(node_points.astype(float), axis=0).argmax()
            rows_by_node += np.array_split(
                rows_by_node[node][node_points[:, axis].argsort()], 2
            )
        self.boxes = np.array(
            [[*points[rows].max(0), *points[rows].min(0)] for rows in rows_by_node]
        )
        self.leaves = [
            (ids[rows], points[rows]) for rows in rows_by_node[self.first_leaf :]
        ]
        self.leaf_visits = 0

    def search(self, queries: np.ndarray, top_k: "BestMatches") -> None:
        """Run a best-first search, passing every potential top-k point to ``top_k``.

        Queries advance in lockstep. At each step, a query expands its frontier node with the
        highest upper bound, and it stops once that bound falls below its kth score.
        """
        upper_bounds = _exact_inner_products(
            np.hstack([queries.clip(min=0), queries.clip(max=0)]), self.boxes
        )
        frontier = np.full_like(upper_bounds, NO_SCORE)
        frontier[:, 0] = upper_bounds[:, 0]
        active = np.arange(len(queries))
        while len(active):
            nodes = frontier[active].argmax(axis=1)
            best_bounds = frontier[active, nodes]
            should_expand = (best_bounds > NO_SCORE) & (
                best_bounds >= top_k.kth[active]
            )
            active = active[should_expand]
            nodes = nodes[should_expand]
            frontier[active, nodes] = NO_SCORE

            is_internal = nodes < self.first_leaf
            children = active[is_internal, None], 2 * nodes[is_internal, None] + [1, 2]
            frontier[children] = upper_bounds[children]
            for leaf in set(nodes[~is_internal].tolist()):
                query_indices = active[nodes == leaf]
                ids, points = self.leaves[leaf - self.first_leaf]
                top_k.offer(
                    query_indices,
                    ids,
                    _exact_inner_products(queries[query_indices], points),
                )
                self.leaf_visits += len(query_indices)
            top_k.settle()


class BestMatches:
    """Tracks each query's current top ``k`` points and the minimum score for new candidates."""

    def __init__(
        self, k: int, lower_bounds: np.ndarray, skipped_ids: np.ndarray | None = None
    ):
        self.kth = lower_bounds.copy()
        self.scores = np.full((len(lower_bounds), k), NO_SCORE)
        self.ids = np.zeros((len(lower_bounds), k), np.int64)
        self._skipped_ids = skipped_ids
        self._offers: list[tuple[np.ndarray, ...]] = []

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        is_candidate = scores >= self.kth[query_indices, None]
        if self._skipped_ids is not None:
            is_candidate &= ids != self._skipped_ids[query_indices, None]
        rows, columns = is_candidate.nonzero()
        self._offers.append((query_indices[rows], ids[columns], scores[rows, columns]))

    def settle(self) -> None:
        """Merge the candidates buffered since the last call into the top-k results."""
        if not self._offers:
            return
        k = self.ids.shape[1]
        updated_queries = np.flatnonzero(
            np.bincount(np.concatenate([batch[0] for batch in self._offers]))
        )
        current = (
            updated_queries.repeat(k),
            self.ids[updated_queries].ravel(),
            self.scores[updated_queries].ravel(),
        )
        query_indices, ids, scores = map(np.concatenate, zip(current, *self._offers))
        order = np.lexsort((ids, ~scores, query_indices))
        top_indices = order[
            np.searchsorted(query_indices[order], updated_queries)[:, None]
            + np.arange(k)
        ]
        self.ids[updated_queries], self.scores[updated_queries] = (
            ids[top_indices],
            scores[top_indices],
        )
        self.kth = np.maximum(self.kth, self.scores[:, -1])
        self._offers = []


def _search_cell(cell: pa.Table, k: int, skip_own_id: bool, leaf_rows: int) -> pa.Table:
    """Search one shard for one block of queries. Query rows have a non-null ``floor``."""
    vector_column = cell["vector"].combine_chunks()
    lengths = value_lengths(vector_column)
    vectors = np.zeros((len(vector_column), max(lengths.max(), 1)), np.int64)
    vectors[np.arange(vectors.shape[1]) < lengths[:, None]] = (
        vector_column.flatten().to_numpy()
    )
    ids = cell["id"].to_numpy()
    is_query = cell["floor"].is_valid().to_numpy()

    query_ids = ids[is_query]
    top_k = BestMatches(
        k, cell["floor"].drop_null().to_numpy(), query_ids if skip_own_id else None
    )
    if 0 < len(query_ids) < len(ids):
        KdTree(ids[~is_query], vectors[~is_query], leaf_rows).search(
            vectors[is_query], top_k
        )
    match_indices = (top_k.scores > NO_SCORE).nonzero()
    columns = (
        query_ids[match_indices[0]],
        top_k.ids[match_indices],
        top_k.scores[match_indices],
    )
    return pa.table(list(columns), names=["query_id", "vec_id", "score"])


def _exact_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products, using Python ints if doubles could lose precision."""
    left_doubles = left.astype(float)
    right_doubles = right.astype(float)
    if (
        np.abs(left_doubles).max() * np.abs(right_doubles).max() * left.shape[1]
        < MAX_EXACT_DOUBLE_INT
    ):
        return (left_doubles @ right_doubles.T).astype(np.int64)
    products = left.astype(object) @ right.astype(object).T
    return products.clip(-MAX_SCORE, MAX_SCORE).astype(np.int64)


def _select_valid_vectors(df: DataFrame, id_column: str) -> DataFrame:
    vector = col("vector").cast("array<bigint>")
    return (
        df.select(col(id_column).cast("bigint").alias("id"), vector.alias("vector"))
        .filter(col("id").isNotNull() & forall("vector", isnotnull))
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def _hash_bucket(name: str, num_buckets: int) -> Column:
    return pmod(xxhash64(lit(name), "id"), lit(num_buckets)).cast("int").alias(name)


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))
