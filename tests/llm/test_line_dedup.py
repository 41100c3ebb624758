from collections import Counter
from itertools import pairwise, takewhile
from os.path import commonprefix
from random import Random

import pyarrow.parquet as pq
import pytest

from signalframe.llm import queries
from signalframe.llm.line_dedup import remove_repeated_lines
from signalframe.llm.suffix_array import build_suffix_array
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    in_order,
    with_conflicting_columns,
)


def brute_force_line_dedup(
    rows, min_run_lines=2, long_line_chars=50, max_occurrences=5
):
    """Deduplicate lines by brute force. Assumes the texts contain no blank lines."""
    rows, seen, results = sorted(rows), set(), []
    counts = Counter(line.strip() for _, text in rows for line in text.split("\n"))
    for doc_id, text in rows:
        lines, removed_indices = text.split("\n"), set()
        stripped_lines = [line.strip() for line in lines]
        for i, line in enumerate(stripped_lines):
            for length in (
                {min_run_lines, 1}
                if len(line) >= long_line_chars or counts[line] > max_occurrences
                else {min_run_lines}
            ):
                window = tuple(stripped_lines[i : i + length])
                if len(window) == length and window in seen:
                    removed_indices.update(range(i, i + length))
                seen.update([window] if len(window) == length else [])
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results.append((doc_id, deduped_text, len(lines), len(removed_indices)))
    return results


def test_suffix_array_and_lcp_match_naive_sort(spark):
    rng = Random(13)
    prefix = rng.choices("abc", k=21)
    sequences = [
        prefix,
        [*prefix, "a"],
        [*prefix[:19], "lone", "b"],
        ["a"] * 17,
        ["a"] * 16,
        [*"ab" * 9],
    ]
    sequences += [rng.choices("aaabc", k=rng.randrange(12)) for _ in range(40)]
    rows = [
        (i, 0, offset, symbol)
        for i, sequence in enumerate(sequences)
        for offset, symbol in enumerate(sequence)
    ]
    df = spark.createDataFrame(
        rows, "doc_order long, version long, place int, symbol string"
    )
    actual = sorted(build_suffix_array(df).collect(), key=lambda row: row.position)

    counts = Counter(row[3] for row in rows)
    symbol_ids = {sequences[row.doc_order][row.place]: row.symbol_id for row in actual}
    suffixes = sorted(
        (
            [
                symbol_ids[sym]
                for sym in takewhile(lambda sym: counts[sym] > 1, sequences[i][offset:])
            ],
            i,
            offset,
        )
        for i, _, offset, symbol in rows
        if counts[symbol] > 1
    )
    assert [(row.doc_order, row.place) for row in actual] == [
        suffix[1:] for suffix in suffixes
    ]
    assert [row.position for row in actual] == list(range(1, len(suffixes) + 1))
    lcp_lengths = [
        len(commonprefix([prev[0], curr[0]])) for prev, curr in pairwise(suffixes)
    ]
    assert [row.lcp for row in actual] == [0, *lcp_lengths]


@pytest.mark.parametrize(
    "chance", [10_000, 150], ids=["no frequent line", "one frequent line"]
)
def test_longer_min_run_matches_brute_force(spark, chance):
    rng = Random(14)
    lines = [*"aaaabcd", "a long line"]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(1, 7))))
        for doc_id in range(200)
    ]
    result_df = remove_repeated_lines(
        documents(spark, rows),
        min_run_lines=3,
        long_line_chars=11,
        chance_occurrences=chance,
    )
    assert in_order(
        result_df.drop("longest_repeat").collect()
    ) == brute_force_line_dedup(rows, 3, 11, chance)


def test_deduplicates_isolated_short_lines_only_when_frequent(spark):
    short_lines = ["Share this page."] * 6 + ["Yes."] * 5
    rows = [(i, f"above {i}\n{line}\nbelow {i}") for i, line in enumerate(short_lines)]
    actual = (
        remove_repeated_lines(documents(spark, rows)).select("doc_id", "text").collect()
    )
    deduped_rows = [(i, f"above {i}\nbelow {i}") for i in range(1, 6)]
    assert in_order(actual) == [rows[0], *deduped_rows, *rows[6:]]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = "\n".join(map(str, range(20_000)))
    cases = [
        (None, "x\na\nb", "x", 3, 2, 2),
        (1, "a\nb\nc", "a\nb\nc", 3, 0, 3),
        (1, "a\nb\nc", "a\nb\nc", 3, 0, 3),
        (2, "\nfirst\n\n a \r\n\n\nb\nc\nlast\n", "\nfirst\n\nlast\n", 5, 3, 3),
        (3, "a\nalone\nb", "a\nalone\nb", 3, 0, 1),
        (4, None, None, 0, 0, 0),
        (5, "", "", 0, 0, 0),
        (6, " \n\n", " \n\n", 0, 0, 0),
        (7, long_text + "\nb\nc", long_text, 20_002, 2, 2),
    ]
    docs = with_conflicting_columns(documents(spark, [case[:2] for case in cases]))
    result_df = remove_repeated_lines(docs)
    actual = result_df.select(
        "doc_id", "text", "n_lines", "n_removed", "longest_repeat"
    ).collect()
    assert in_order(actual) == [(doc_id, *expected) for doc_id, _, *expected in cases]
    assert_conflicting_columns_preserved(result_df)
    assert remove_repeated_lines(documents(spark, [])).isEmpty()


def test_repeated_lines_matches_brute_force_on_sample(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    actual = queries.repeated_lines(spark, sample_dir).drop("longest_repeat").collect()
    assert in_order(actual) == brute_force_line_dedup(
        zip(table["doc_id"], table["text"])
    )
