"""Helpers for small test corpora. All texts, toxic examples and benchmark items are synthetic."""

import re
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS\n",
    "ÉCOLE İstanbul ΟΔΟΣ straße é ́x",
    "no break line\x1cseparator\x85next　wide",
    "日本語のテキスト 😀👩‍👩‍👧 \x00 nul",
    "it's they'LL  'tis 1234567 3.14 <|endoftext|> x<|startoftext|>y",
    "a" * 3000,
    "... !!! ---",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    *"row key size range salt version doc_order block lines place fingerprint".split(),
    *"group copy label terms matches words c0 c1 draw has_words".split(),
    "dotted.name",
]


def generate_text(rng: Random, num_words: int, vocab_size: int = 3000) -> str:
    """Generate text from synthetic words with a long-tailed frequency distribution."""
    syllables = "ba ne ki ro tu la mi so ve da".split()
    ranks = (int(vocab_size ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(rank)) for rank in ranks
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    df = spark.createDataFrame(table if rows else [], "doc_id bigint, text string")
    return df.repartition(partitions)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *[lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    rows = df.toArrow().select(CONFLICTING_COLUMN_NAMES).to_pylist()
    assert rows and all(
        row == dict(zip(CONFLICTING_COLUMN_NAMES, CONFLICTING_COLUMN_NAMES))
        for row in rows
    )


def in_order(rows) -> list[tuple]:
    """Return the rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
