"""Convert raw documents to token ids: filter, deduplicate, decontaminate and tokenize.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

``DATA_DIR`` contains the Parquet tables ``documents``, ``labels`` and ``benchmark``. Each stage's
output is materialized to shared storage and read back by the next, so losing an executor only
recomputes part of one stage. Every stage except the last preserves its input columns. Empty input
produces empty output, and null text is treated as having no words.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, struct, when

from signalframe.llm.decontamination import drop_contaminated
from signalframe.llm.documents import unpack_rows
from signalframe.llm.line_dedup import remove_repeated_lines
from signalframe.llm.prefix_bpe import PrefixBpe, encode_texts
from signalframe.llm.queries import BYTE_VOCABULARY, read_table, fit_toxicity_model
from signalframe.llm.shuffles import saved
from signalframe.llm.simhash import drop_near_duplicates
from signalframe.llm.tokenizing import vocabulary_path
from signalframe.llm.toxicity import drop_toxic
from signalframe.session import build_session


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Fit a toxicity model on the labeled documents and drop documents with a toxic sentence."""
    return drop_toxic(docs, fit_toxicity_model(spark, docs, data_dir))


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate line runs, keeping the first. Update ``n_chars`` and drop emptied documents."""
    deduped = remove_repeated_lines(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    updates = {"text": col("text")}
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = when(col("n_removed") > 0, length).otherwise(
            col("row.n_chars")
        )
    return unpack_rows(
        deduped.filter("n_removed = 0 OR n_removed < n_lines"), **updates
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or paraphrased."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def as_token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each document and return ``doc_id``, ``ids`` and ``n_tokens``."""
    bpe = PrefixBpe.load(vocabulary_path(BYTE_VOCABULARY))
    encoded = encode_texts(docs.select("doc_id", "text"), bpe)
    return encoded.withColumn("n_tokens", size("ids").cast("bigint"))


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_repeated_lines),
    ("simhash_near_dedup", without_near_duplicates),
    ("decontamination", without_benchmark_leaks),
    ("byte_bpe", as_token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the remaining documents' token ids."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument("data_dir", help="folder with documents, labels and benchmark")
    parser.add_argument("output_dir", help="new folder for the token ids, as Parquet")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
