"""Parse a model response into summary, causes and actions sections."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    lit,
    ltrim,
    nullif,
    split,
    substr,
    substring,
    transform,
    when,
)

from signalframe.functions.text import concat_text, strip

# Fallbacks for sections that are empty in the response.
SUMMARY_FALLBACK_LENGTH = 200
DEFAULT_CAUSES = "Multiple potential factors may have contributed to this anomaly."
DEFAULT_ACTIONS = "Monitor service health and investigate underlying infrastructure."

_SUMMARY, _CAUSES, _ACTIONS = "S", "C", "A"


def split_tagged_passages(response: Column) -> Column:
    """Split a response on headings into passages, each prefixed with a one-letter section tag.

    A line containing "possible" and either "cause" or "root" is a causes heading. Otherwise, a
    line containing "recommend" or "action" is an actions heading. Headings and blank lines are
    dropped, and every other line is trimmed and prefixed with a space.
    """

    def encode_line(line: Column) -> Column:
        return (
            when(
                line.rlike("(?i)possible") & line.rlike("(?i)cause|root"),
                "\n" + _CAUSES,
            )
            .when(line.rlike("(?i)recommend|action"), "\n" + _ACTIONS)
            .when(line != "", concat_text(" ", line))
        )

    lines = transform(split(response, "\n"), strip)
    return split(
        concat_text(_SUMMARY, array_join(transform(lines, encode_line), "")), "\n"
    )


def build_section_columns(response: Column, passages: Column) -> dict[str, Column]:
    """Build the three sections from ``split_tagged_passages`` output, using fallbacks if empty."""

    def extract_section(tag: str, fallback: Column) -> Column:
        matching_passages = transform(
            passages,
            lambda passage: when(passage.startswith(tag), substr(passage, lit(2))),
        )
        return coalesce(
            nullif(ltrim(array_join(matching_passages, "")), lit("")), fallback
        )

    return {
        "summary": extract_section(
            _SUMMARY, substring(strip(response), 1, SUMMARY_FALLBACK_LENGTH)
        ),
        "possible_causes": extract_section(_CAUSES, lit(DEFAULT_CAUSES)),
        "recommended_actions": extract_section(_ACTIONS, lit(DEFAULT_ACTIONS)),
    }
