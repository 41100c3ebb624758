"""Document keys that tolerate null and duplicate ids.

Per-document results are keyed by ``DOC_KEY``, a composite of the id (nulls last) and a hash of the
text. Rows with the same key are treated as one document, and the key defines document order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

DOC_KEY = ["doc_order", "version"]

MAX_DOC_ID = 2**63 - 1


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def valid_utf8_text() -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 bytes replaced by U+FFFD."""
    return make_valid_utf8(text_or_empty())


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def key_columns() -> list[Column]:
    doc_order = coalesce(col("doc_id").cast("bigint"), lit(MAX_DOC_ID))
    return [doc_order.alias("doc_order"), xxhash64(text_or_empty()).alias("version")]


def pack_rows(docs: DataFrame) -> DataFrame:
    """Add the key columns and nest the input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(*key_columns(), struct("*").alias("row"))


def unpack_rows(rows: DataFrame, **extra_columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``extra_columns``, replacing columns of the same name."""
    remaining = dict(extra_columns)
    columns = [
        remaining.pop(name.lower(), col("row")[name]).alias(name)
        for name in rows.schema["row"].dataType.names
    ]
    return rows.select(
        *columns, *[column.alias(name) for name, column in remaining.items()]
    )
