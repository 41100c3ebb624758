"""Generalized suffix array and longest common prefix (LCP) construction on DataFrames.

Suffixes are sorted by prefix doubling (Manber and Myers, 1993). A suffix's rank is the number of
suffixes that are smaller in their first ``span`` symbols. Combining it with the rank ``span``
positions ahead gives the rank for twice the span. A rank is final once all suffixes that share it
are identical, as detected by their hashes, so duplicates of a long sequence need no extra
iterations. Sequences whose ranks are all final are excluded from later iterations. Each iteration
uses salted aggregations and joins, so the symbol distribution may be arbitrarily skewed.

Each sequence is a document identified by ``DOC_KEY``, and a suffix is identified by its offset
(``place``) in that document.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bit_xor,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    explode,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)
from pyspark.sql.window import WindowSpec

from signalframe.lineage import write_and_aggregate
from signalframe.llm.documents import DOC_KEY
from signalframe.llm.shuffles import salt, saved, with_running_total
from signalframe.operators.joins import union_all
from signalframe.operators.numbering import with_global_row_number
from signalframe.session import get_shuffle_partitions

SUFFIX_KEY = [*DOC_KEY, "place"]

END_OF_SEQUENCE = -1
CHUNKS_PER_PARTITION = 8

_SUB_BUCKET_KEY = ["rank", "next", "salt"]


def build_suffix_array(symbols: DataFrame) -> DataFrame:
    """Build the suffix array from rows with the ``SUFFIX_KEY`` columns and a ``symbol``.

    Duplicate rows count once. A symbol that occurs only once cannot be part of a repeat, so it is
    dropped and, like a gap in ``place``, terminates the preceding suffixes. Each remaining row
    keeps its extra columns and gains:

    - ``symbol_id``: an integer id for its symbol, which defines the alphabet order;
    - ``position``: its 1-based suffix array index, with ties broken by ``SUFFIX_KEY``;
    - ``lcp``: the length of its longest common prefix with the suffix at the previous position.
    """
    extra_cols = symbols.drop(*SUFFIX_KEY, "symbol").columns
    ranked_df = _rank_suffixes(symbols).select(
        *SUFFIX_KEY, *extra_cols, "length", "rank", "history", "before"
    )
    suffix_array_df = saved(
        with_global_row_number(
            ranked_df, [col(name) for name in ("rank", *SUFFIX_KEY)], "position"
        )
    )
    return _with_lcp(suffix_array_df).select(
        *SUFFIX_KEY, *extra_cols, "symbol_id", "position", "lcp"
    )


def sequence_window() -> WindowSpec:
    return Window.partitionBy(*DOC_KEY).orderBy("place")


def _rank_suffixes(symbols: DataFrame) -> DataFrame:
    """Compute each suffix's final ``rank``, its ``length`` and its rank ``history``."""
    state_df = _rank_by_first_symbol(symbols)
    span = 1
    converged_dfs = []
    while True:
        stats = array(count_if("is_open"), zeroifnull(F.max("rank")))
        state_df, (unresolved_count, max_rank) = write_and_aggregate(
            _with_next_rank(state_df, span), stats
        )
        converged_dfs.append(state_df.filter(~col("is_needed")))
        if not unresolved_count:
            return union_all(converged_dfs)
        state_df = _prefix_doubling_step(
            state_df.filter("is_needed"), math.isqrt(max_rank) + 1
        )
        span = 2 * span


def _rank_by_first_symbol(symbols: DataFrame) -> DataFrame:
    """Rank by first symbol, adding the preceding symbol (``before``) and suffix hash (``whole``)."""
    spark = symbols.sparkSession
    doc_window = sequence_window()
    offset = col("place")
    passthrough_cols = symbols.drop("symbol").columns
    unranked_df = symbols.select(
        *passthrough_cols,
        salt(spark, *SUFFIX_KEY).alias("salt"),
        lit(0).cast("bigint").alias("rank"),
        col("symbol").alias("next"),
        xxhash64(*SUFFIX_KEY).alias("whole"),
    )
    # Each suffix key has its own hash here, so is_open selects symbols that occur more than once.
    chunk = pmod(
        xxhash64("next"), lit(CHUNKS_PER_PARTITION * get_shuffle_partitions(spark))
    )
    repeated_symbols_df = _compute_new_ranks(
        saved(_count_sub_buckets(unranked_df, chunk).filter("is_open"))
    )
    reverse_window = Window.partitionBy(*DOC_KEY, "stretch").orderBy(offset.desc())
    is_contiguous = lag(offset).over(doc_window) == offset - 1
    return (
        unranked_df.join(repeated_symbols_df, _SUB_BUCKET_KEY)
        .withColumn("is_repeat", lag(offset).over(doc_window).eqNullSafe(offset))
        .filter(~col("is_repeat"))
        .select(
            *passthrough_cols,
            "salt",
            "is_open",
            col("new_rank").alias("rank"),
            array("new_rank").alias("history"),
            when(is_contiguous, lag("new_rank").over(doc_window)).alias("before"),
            (offset - row_number().over(doc_window)).alias("stretch"),
        )
        .withColumn("length", row_number().over(reverse_window))
        .withColumn("whole", bit_xor(xxhash64("rank", "length")).over(reverse_window))
        .drop("stretch")
    )


def _with_next_rank(state_df: DataFrame, span: int) -> DataFrame:
    """Add the rank ``span`` positions ahead and flag sequences that have unresolved ranks."""
    next_rank = when(col("length") > span, lead("rank", span).over(sequence_window()))
    unbounded_window = sequence_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return state_df.withColumns(
        {
            "next": next_rank.otherwise(END_OF_SEQUENCE),
            "is_needed": bool_or("is_open").over(unbounded_window),
        }
    )


def _prefix_doubling_step(state_df: DataFrame, chunk_width: int) -> DataFrame:
    sub_buckets_df = _count_sub_buckets(
        state_df.filter("is_open"), floor(col("next") / chunk_width)
    )
    rank = coalesce("new_rank", "rank")
    return (
        state_df.drop("is_open")
        .join(_compute_new_ranks(sub_buckets_df), _SUB_BUCKET_KEY, "left")
        .withColumns({"rank": rank, "history": array_append("history", rank)})
        .fillna({"is_open": False})
        .drop("new_rank")
    )


def _count_sub_buckets(suffixes_df: DataFrame, chunk: Column) -> DataFrame:
    """Count suffixes per (``rank``, ``next``) sub-bucket and flag those whose suffixes differ."""
    sub_bucket_window = Window.partitionBy("rank", "chunk", "next")
    is_unresolved = F.min("low").over(sub_bucket_window) != F.max("high").over(
        sub_bucket_window
    )
    return (
        suffixes_df.groupBy(*_SUB_BUCKET_KEY)
        .agg(count("*"), F.min("whole"), F.max("whole"))
        .toDF(*_SUB_BUCKET_KEY, "members", "low", "high")
        .withColumn("chunk", chunk)
        .repartition("rank", "chunk")
        .withColumns(
            {"size": F.sum("members").over(sub_bucket_window), "is_open": is_unresolved}
        )
        .drop("low", "high")
    )


def _compute_new_ranks(sub_buckets_df: DataFrame) -> DataFrame:
    new_rank = col("rank") + col("through") - col("size")
    totals_df = with_running_total(sub_buckets_df, "members", "rank", "next", "through")
    return totals_df.select(*_SUB_BUCKET_KEY, "is_open", new_rank.alias("new_rank"))


def _with_lcp(suffix_array_df: DataFrame) -> DataFrame:
    """Add ``lcp``, comparing symbols only for irreducible values (Kärkkäinen et al., 2009).

    If a suffix and its predecessor follow the same symbol, their common prefix ends at the same
    offset as that of the suffix starting one symbol earlier. The remaining (irreducible) LCP values
    sum to O(n log n).
    """
    suffix_array_df = suffix_array_df.withColumn("symbol_id", col("history")[0])
    predecessor = struct(*SUFFIX_KEY, "length", "rank", "history", "before")
    predecessors_df = suffix_array_df.select(col("position") + 1, predecessor).toDF(
        "position", "other"
    )
    is_reducible = coalesce(col("before") == col("other.before"), lit(False))
    irreducible_df = suffix_array_df.join(predecessors_df, "position", "left").filter(
        ~is_reducible
    )

    # If ranks match in only the first n doubling steps, the LCP is less than 2**n.
    matching_steps = size(
        F.filter(zip_with("history", "other.history", equal_null), lambda x: x)
    )
    upper_bound = F.pow(lit(2), greatest(matching_steps, lit(0))).cast("bigint")
    full_match_length = when(col("rank") == col("other.rank"), col("length"))
    max_lcp = full_match_length.otherwise(
        least(upper_bound - 1, "length", "other.length")
    )
    probe_offsets = sequence(
        full_match_length.otherwise(shiftright(upper_bound, 1)), max_lcp
    )
    probes_df = irreducible_df.withColumn("at_most", max_lcp).withColumn(
        "step", explode(probe_offsets)
    )

    def build_join_key(prefix: str = "", step: Column = col("step")) -> Column:
        offset = (col(f"{prefix}place") + step).cast("bigint").alias("place")
        return struct(*[col(prefix + name) for name in DOC_KEY], offset)

    symbols_df = suffix_array_df.select(build_join_key(step=lit(0)), "symbol_id")
    is_prefix_end = (col("step") == col("at_most")) | (col("mine") != col("theirs"))
    prefix_ends_df = (
        probes_df.withColumns(
            {"here": build_join_key(), "there": build_join_key("other.")}
        )
        .join(symbols_df.toDF("here", "mine"), "here", "left")
        .join(symbols_df.toDF("there", "theirs"), "there", "left")
        .filter(is_prefix_end)
        .groupBy(*SUFFIX_KEY)
        .agg(F.min(col("place") + col("step")).alias("reach"))
    )
    lcp = F.max("reach").over(sequence_window()) - col("place")
    return suffix_array_df.join(prefix_ends_df, SUFFIX_KEY, "left").withColumn(
        "lcp", lcp
    )
