import math
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from signalframe.llm.kd_search import (
    MAX_SCORE,
    NO_SCORE,
    BestMatches,
    KdTree,
    quantize,
    top_inner_products,
)
from tests.llm.corpus import in_order, with_conflicting_columns


def brute_force_knn(vectors, query_ids, k):
    def clipped_dot(left, right):
        return max(-MAX_SCORE, min(sum(x * y for x, y in zip(left, right)), MAX_SCORE))

    neighbors = []
    for query_id in query_ids:
        candidates = [
            (-clipped_dot(vectors[query_id], vectors[vec_id]), vec_id)
            for vec_id in vectors
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(candidates)[:k], start=1)
        neighbors += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in top_k
        ]
    return in_order(neighbors)


def search(spark, rows, k, **size_options):
    vectors = with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, vector array<long>")
    )
    queries = vectors.filter("vec_id % 5 = 0").withColumnRenamed("vec_id", "query_id")
    return in_order(
        top_inner_products(
            vectors, queries, k, skip_own_id=True, **size_options
        ).collect()
    )


@pytest.mark.parametrize("k", [3, 70])
def test_matches_brute_force_with_ties_across_shards_and_blocks(spark, k):
    rng = Random(5)
    vectors = {
        vec_id: [rng.randint(-3, 3) for _ in range(4)] for vec_id in range(-100, 100)
    }
    vectors |= {vec_id: [2, 2, 2, 2] for vec_id in range(100, 200)}
    actual = search(
        spark, list(vectors.items()), k, shard_rows=60, block_rows=25, leaf_rows=4
    )
    assert actual == brute_force_knn(vectors, range(-100, 200, 5), k)


def test_handles_edge_case_vectors(spark):
    vectors = {
        0: [1, 2],
        1: [3],
        2: [],
        5: [2**40 + 1, 1],
        6: [2**20 + 1, 1],
        7: [-(2**62), 0],
    }
    rows = [
        *vectors.items(),
        (1, [3]),
        (1, [9]),
        (None, [5]),
        (10, None),
        (15, [1, None]),
    ]
    assert search(spark, rows, 20) == brute_force_knn(vectors, [0, 5], 20)
    assert search(spark, [(0, [1])], 20) == search(spark, [], 20) == []


def test_only_finite_embeddings_are_quantized(spark):
    rows = [[-0.01, 0.5], None, [None], [math.nan], [1.0, -math.inf], [3e38]]
    embeddings = spark.createDataFrame(
        [(row,) for row in rows], "embedding array<float>"
    )
    actual = embeddings.select(quantize(col("embedding"), 64)).collect()
    assert [row[0] for row in actual] == [[-1, 32], None, None, None, None, [MAX_SCORE]]


def test_bounding_boxes_and_propagated_score_prune_most_leaves():
    rng = np.random.default_rng(6)
    points = rng.integers(-999, 999, (4096, 3))
    queries = rng.integers(-9, 9, (50, 3))
    tree = KdTree(np.arange(4096), points, 8)
    top_k = BestMatches(5, np.full(50, NO_SCORE))
    tree.search(queries, top_k)
    assert (top_k.scores == -np.sort(-(queries @ points.T))[:, :5]).all()
    assert tree.leaf_visits < 50 * len(tree.leaves) / 20

    low_score_tree = KdTree(np.arange(4096), points // 2, 8)
    low_score_tree.search(queries, BestMatches(5, top_k.kth))
    assert low_score_tree.leaf_visits == 0
