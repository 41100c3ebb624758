"""Reachability and connected components as iterative joins, checkpointed between iterations."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from signalframe.lineage import (
    checkpoint,
    checkpoint_and_aggregate,
    write_and_aggregate,
)
from signalframe.operators.joins import broadcast_if_small, union_all
from signalframe.operators.numbering import with_global_row_number

WORD_BITS = 64


def compute_reachability(
    nodes: DataFrame, edges: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Compute reachability for each node in a directed graph, with no depth limit.

    ``nodes`` must be unique by ``node``, and ``edges`` by ``source`` and ``target``, with no
    self-loops. The ``scope`` columns in both identify independent graphs. Returns one row per node
    with ``reached_count`` (excluding itself), ``hops`` (its maximum shortest-path distance) and
    ``farthest`` (the smallest node at that distance, or itself if it reaches none).

    Runs a breadth-first search from all nodes at once. Reachable sets are stored as bitsets, one
    64-bit word per row, to avoid materializing node pairs or holding a whole set in one task.
    Nodes with the same parent get adjacent bits, since reaching the parent reaches them all.
    """
    parents = (
        edges.groupBy(*scope, "target")
        .agg(F.min("source"))
        .toDF(*scope, "node", "parent")
    )
    nodes_with_parent = nodes.join(parents, [*scope, "node"], "left")
    sort_columns = [col(name) for name in (*scope, "parent", "node")]
    bit_offset = col("number") % WORD_BITS
    node_bits = with_global_row_number(
        nodes_with_parent, sort_columns, "number"
    ).select(
        *scope,
        "node",
        (col("number") - bit_offset).alias("word"),
        call_function("shiftleft", lit(1).cast("bigint"), bit_offset.cast("int")).alias(
            "bit"
        ),
    )
    incoming_edges = broadcast_if_small(edges.withColumnRenamed("target", "node"))

    initial_columns = {"seen": col("bit"), "latest": col("bit"), "hops": lit(0)}
    state = node_bits.withColumns(initial_columns).drop("bit")
    for hop in count(1):
        state, max_hops = checkpoint_and_aggregate(
            _propagate_frontier(state, incoming_edges, scope, hop), F.max("hops")
        )
        if max_hops != hop:
            return _summarize_reachability(state, node_bits, scope)


def _propagate_frontier(
    state: DataFrame, incoming_edges: DataFrame, scope: Sequence[str], hop: int
) -> DataFrame:
    """Run one BFS step, merging each node's frontier into its predecessors' reachable sets."""
    messages = (
        state.filter(col("hops") == hop - 1)
        .join(incoming_edges, [*scope, "node"])
        .select(
            *scope, col("source").alias("node"), "word", col("latest").alias("offered")
        )
    )
    seen_bits = zeroifnull("seen")
    new_bits = zeroifnull("offered").bitwiseAND(bitwise_not(seen_bits))
    return (
        union_all([state, messages])
        .groupBy(*scope, "node", "word")
        .agg(
            *[
                bit_or(name).alias(name)
                for name in ("offered", "seen", "latest", "hops")
            ]
        )
        .select(
            *scope,
            "node",
            "word",
            seen_bits.bitwiseOR(new_bits).alias("seen"),
            when(new_bits != 0, new_bits).otherwise(col("latest")).alias("latest"),
            when(new_bits != 0, hop).otherwise(col("hops")).alias("hops"),
        )
    )


def _summarize_reachability(
    state: DataFrame, node_bits: DataFrame, scope: Sequence[str]
) -> DataFrame:
    members_by_word = node_bits.groupBy(*scope, "word").agg(
        collect_list(struct("node", "bit")).alias("members")
    )

    def node_if_in_frontier(member: Column) -> Column:
        return when(member["bit"].bitwiseAND(col("latest")) != 0, member["node"])

    return (
        state.join(members_by_word, [*scope, "word"])
        .withColumn("farthest", array_min(transform("members", node_if_in_frontier)))
        .groupBy(*scope, "node")
        .agg(
            (F.sum(bit_count("seen")) - 1).alias("reached_count"),
            F.max("hops").alias("hops"),
            min_by("farthest", struct(-col("hops"), "farthest")).alias("farthest"),
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to every ``node`` that appears as a ``source`` or ``target``.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020). Each iteration merges every
    node into the node with the lowest hash among itself and its neighbours. This shrinks any
    graph, including a long path, by a constant fraction on average, so the iteration count is
    logarithmic in the graph size. The edge count never grows, and high-degree nodes are only
    ever aggregated or joined.
    """
    source, target = col("source"), col("target")
    endpoints = least(source, target).alias("source"), greatest(source, target).alias(
        "target"
    )
    label_stack = []
    for iteration in count():
        remaining_edges = edges.filter(source != target).select(*endpoints).distinct()
        edges, edge_count = write_and_aggregate(remaining_edges, F.count("*"))
        if label_stack and not edge_count:
            break
        representatives = checkpoint(_find_min_neighbours(edges, iteration))
        label_stack.append(representatives)
        edges = _relabel(
            _relabel(edges, "source", representatives), "target", representatives
        )

    labels = label_stack.pop()
    while label_stack:
        labels = _relabel(label_stack.pop(), "component", labels)
    return labels


def _find_min_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    def hash_node(column: str) -> Column:
        return xxhash64(lit(iteration), column)

    min_endpoint = when(
        hash_node("source") < hash_node("target"), col("source")
    ).otherwise(col("target"))
    return (
        edges.select(
            explode(array("source", "target")).alias("node"), min_endpoint.alias("end")
        )
        .groupBy("node")
        .agg(min_by("end", hash_node("end")).alias("component"))
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component, leaving unlabelled nodes unchanged."""
    label_lookup = labels.select(
        col("node").alias(column), col("component").alias("_label")
    )
    joined = df.join(label_lookup, column, "left")
    return joined.withColumn(column, coalesce("_label", column)).drop("_label")
