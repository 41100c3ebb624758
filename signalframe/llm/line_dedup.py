"""Deduplicate repeated runs of lines using a suffix array over line ids.

Suffixes that share their first ``depth`` lines form one interval of the suffix array, within which
the longest common prefix (LCP) is at least ``depth``. The earliest suffix in each interval is kept
and the rest are duplicates. Overlapping duplicates combine into the maximal repeated runs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    bool_or,
    btrim,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    get,
    greatest,
    left,
    length,
    lit,
    min_by,
    posexplode_outer,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from signalframe.llm.documents import (
    DOC_KEY,
    pack_rows,
    key_columns,
    unpack_rows,
    text_or_empty,
)
from signalframe.llm.shuffles import saved, with_running_total
from signalframe.llm.suffix_array import (
    CHUNKS_PER_PARTITION,
    SUFFIX_KEY,
    build_suffix_array,
)
from signalframe.llm.words import WHITE_SPACE
from signalframe.operators.joins import union_all
from signalframe.session import get_shuffle_partitions

MIN_RUN_LINES = 2
LONG_LINE_CHARS = 50

# A short line may occur this many times by chance; above that it is treated as boilerplate.
CHANCE_OCCURRENCES = 5

# Match a newline before a non-blank line, so blank lines stay attached to the preceding line.
LINE_BREAK_PATTERN = r"\n(?=[\t\x0B\f\r ]*+\S)"


def remove_repeated_lines(
    docs: DataFrame,
    min_run_lines: int = MIN_RUN_LINES,
    long_line_chars: int = LONG_LINE_CHARS,
    chance_occurrences: int = CHANCE_OCCURRENCES,
) -> DataFrame:
    """Remove duplicate runs of at least ``min_run_lines`` lines from ``text``.

    A single line is also deduplicated if it has at least ``long_line_chars`` characters or occurs
    more than ``chance_occurrences`` times across all documents. The first occurrence of each line
    is kept, ordered by ``doc_id`` (nulls last) and then by position in the document. Lines are
    trimmed before comparison. Blank lines do not count towards or break a run, and are kept or
    removed with the preceding line.

    All input rows and columns are returned, plus ``n_lines``, ``n_removed`` and ``longest_repeat``
    (the length of the longest run of lines that also occurs elsewhere). A null text stays null and
    has no lines. Rows with the same id and text are treated as one document and get the same
    result; different texts with the same id are ordered by their hash.
    """
    lines = saved(_explode_hashed_lines(docs, long_line_chars))
    suffixes = saved(build_suffix_array(lines))
    covered_indices = sequence("place", col("place") + col("depth") - 1).alias(
        "covered"
    )
    duplicates = _find_duplicate_suffixes(
        suffixes, min_run_lines, chance_occurrences
    ).select(*DOC_KEY, covered_indices)
    line_counts = lines.groupBy(*DOC_KEY).agg(
        (F.max("place") - F.min("place") + 1).alias("count")
    )
    dedup_results = (
        union_all([line_counts, duplicates, _longest_repeat_lengths(suffixes)])
        .groupBy(*DOC_KEY)
        .agg(
            F.max("count").cast("bigint").alias("n_lines"),
            array_distinct(flatten(collect_list("covered"))).alias("removed"),
            F.max("repeat").alias("longest_repeat"),
        )
    )
    text = col("row.text").cast("string")
    has_duplicates = size("removed") > 0
    retained_indices = array_except(sequence(lit(0), size("lines") - 1), "removed")
    deduped_text = array_join(
        transform(retained_indices, lambda i: get("lines", i)), "\n"
    )
    joined_df = pack_rows(docs).join(dedup_results, DOC_KEY, "left")
    return unpack_rows(
        joined_df.withColumn("lines", when(has_duplicates, _split_lines(text))),
        text=when(has_duplicates, deduped_text).otherwise(text),
        n_lines=zeroifnull("n_lines"),
        n_removed=zeroifnull(array_size("removed")).cast("bigint"),
        longest_repeat=zeroifnull("longest_repeat"),
    )


def _split_lines(text: Column) -> Column:
    return split(text, LINE_BREAK_PATTERN)


def _explode_hashed_lines(docs: DataFrame, long_line_chars: int) -> DataFrame:
    """Explode documents into one row per non-blank line, replacing the text with a 128-bit hash."""
    content = col("content")
    digest = struct(
        xxhash64(content).alias("high"), xxhash64(lit(1), content).alias("low")
    )
    is_long = length(left(content, lit(long_line_chars))) >= long_line_chars
    return (
        docs.select(*key_columns(), _split_lines(text_or_empty()).alias("lines"))
        .select(*DOC_KEY, posexplode_outer("lines").alias("place", "line"))
        .withColumn("content", btrim("line", lit(WHITE_SPACE.decode())))
        .filter(content != "")
        .select(*SUFFIX_KEY, digest.alias("symbol"), is_long.alias("is_long"))
    )


def _find_duplicate_suffixes(
    suffixes: DataFrame, min_run_lines: int, chance_occurrences: int
) -> DataFrame:
    """Return the suffixes whose first ``depth`` lines also occur earlier, excluding chance repeats.

    Anti-joins against the few positions retained per interval, which avoids the skew of using a
    frequent line as a join key.
    """
    num_chunks = CHUNKS_PER_PARTITION * get_shuffle_partitions(suffixes.sparkSession)
    first_occurrence = min_by("position", struct(*SUFFIX_KEY))
    runs = (
        suffixes.withColumn("depth", lit(min_run_lines))
        .withColumn("opens", (col("lcp") < col("depth")).cast("int"))
        .withColumn(
            "chunk", floor(col("position") / (suffixes.count() // num_chunks + 1))
        )
    )
    retained_df = (
        with_running_total(runs, "opens", "depth", "position", "interval")
        .groupBy("depth", "interval")
        .agg(first_occurrence.alias("position"))
        .select("position", "depth")
    )
    if min_run_lines > 1:
        # A depth-1 interval contains all suffixes that start with the same symbol.
        is_chance_repeat = ~bool_or("is_long") & (count("*") <= chance_occurrences)
        interval_positions = sequence(F.min("position"), F.max("position"))
        retained_positions = when(is_chance_repeat, interval_positions).otherwise(
            array(first_occurrence)
        )
        retained_by_line = suffixes.groupBy("symbol_id").agg(
            retained_positions.alias("staying")
        )
        retained_df = retained_df.union(
            retained_by_line.select(explode("staying"), lit(1))
        )
    candidates = suffixes.withColumn("depth", explode(lit(sorted({1, min_run_lines}))))
    return candidates.join(retained_df, ["position", "depth"], "left_anti")


def _longest_repeat_lengths(suffixes: DataFrame) -> DataFrame:
    """Return the length of each document's longest repeated run of lines.

    A suffix's maximum LCP is always with an adjacent entry in the suffix array.
    """
    successors = suffixes.select(col("position") - 1, "lcp").toDF(
        "position", "next_lcp"
    )
    joined_df = suffixes.join(successors, "position", "left")
    return joined_df.groupBy(*DOC_KEY).agg(
        F.max(greatest("lcp", "next_lcp")).alias("repeat")
    )
