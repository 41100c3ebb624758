"""Queries that run each corpus operator on a full table in a directory of ``NAME.parquet`` tables.

Large outputs are replaced with digests so that two runs can be compared row by row.
"""

import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    collect_set,
    crc32,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    sort_array,
    to_json,
    trim,
    zeroifnull,
)

from signalframe.lineage import new_scratch_path
from signalframe.llm import toxicity
from signalframe.llm.arrays import value_lengths, lengths_to_offsets
from signalframe.llm.decontamination import find_leaks
from signalframe.llm.documents import text_or_empty
from signalframe.llm.kd_search import quantize, top_inner_products
from signalframe.llm.line_dedup import remove_repeated_lines
from signalframe.llm.prefix_bpe import PrefixBpe, decode_ids, encode_texts
from signalframe.llm.quality import score_quality, train_quality
from signalframe.llm.sharding import shard_by_bytes, stored_size_bytes
from signalframe.llm.simhash import near_duplicate_groups
from signalframe.llm.substring_dedup import remove_repeated_windows
from signalframe.llm.tasks import with_computed_columns
from signalframe.llm.token_store import TokenStore, write_token_store
from signalframe.llm.tokenizing import DocumentTokenizer, vocabulary_path
from signalframe.llm.toxicity_training import train_toxicity

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
END_ID = 2

EMBEDDING_SCALE = 64
QUERY_STRIDE = 20
NUM_NEIGHBOURS = 20

NUM_SHARDS = 8
QUALITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_store_round_trip(
    spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store and fetch each one back through its index."""
    tokenizer = DocumentTokenizer.load(
        vocabulary_path(WORD_VOCABULARY, vocabulary_dir), END_ID
    )
    written_store = write_token_store(
        _read_texts(spark, data_dir), tokenizer, new_scratch_path(spark, "tokens")
    )
    store = TokenStore.open(written_store.folder)

    def compute_digests(ids: pa.Array) -> list[np.ndarray]:
        values = ids.flatten().to_numpy().astype("<u4")
        lengths = value_lengths(ids)
        checksums = [
            zlib.crc32(values[start:end])
            for start, end in pairwise(lengths_to_offsets(lengths))
        ]
        return [lengths, np.array(checksums, np.int64)]

    tokens_df = store.fetch(store.keys(spark))
    ddl = "n_tokens bigint, ids_crc32 bigint"
    return with_computed_columns(
        tokens_df, [col("ids")], compute_digests, ddl, drop=["ids"]
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 20th embedding, return the top 20 other embeddings by quantized inner product."""
    vector = quantize(col("embedding"), EMBEDDING_SCALE).alias("vector")
    vectors_df = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    queries_df = vectors_df.filter(col("vec_id") % QUERY_STRIDE == 0).toDF(
        "query_id", "vector"
    )
    return top_inner_products(vectors_df, queries_df, NUM_NEIGHBOURS, skip_own_id=True)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``contaminated`` flag, matching benchmark items and maximum overlap."""
    docs = _read_texts(spark, data_dir)
    leaks_df = find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    leaks_by_doc_df = leaks_df.groupBy(col("doc_id").alias("leaking_id")).agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("overlap").alias("overlap"),
    )
    join_condition = col("doc_id").eqNullSafe(col("leaking_id"))
    return docs.join(leaks_by_doc_df, join_condition, "left").select(
        "doc_id",
        col("overlap").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        zeroifnull("overlap").alias("overlap"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and decoded bytes."""
    bpe = PrefixBpe.load(vocabulary_path(BYTE_VOCABULARY, vocabulary_dir))
    return decode_ids(encode_texts(_read_texts(spark, data_dir), bpe), bpe).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(btrim(to_json("ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def fit_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Fit a toxicity model, holding out one of five folds of the labels."""
    labels_df = read_table(spark, data_dir, "labels").filter(~_in_fold(0, of=5))
    return train_toxicity(docs, labels_df)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. Labels in the ``held_out`` fold are not used in training."""
    docs = _read_texts(spark, data_dir)
    scored_df = toxicity.score_toxicity(docs, fit_toxicity_model(spark, docs, data_dir))
    return _select_predictions(
        scored_df, "toxicity", toxicity.THRESHOLD, _in_fold(0, of=5)
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across eight shards balanced by byte size."""
    return shard_by_bytes(_read_texts(spark, data_dir), NUM_SHARDS).select(
        "doc_id",
        stored_size_bytes().alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups_df = near_duplicate_groups(_read_texts(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings seen in earlier documents; return word counts and a digest of the rest."""
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return remove_repeated_windows(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first; return each text and its removed line count."""
    return remove_repeated_lines(_read_texts(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, using positive labels outside the ``held_out`` fold."""
    docs = _read_texts(spark, data_dir)
    held_out = _in_fold(2, of=4)
    trusted_df = read_table(spark, data_dir, "labels").filter(
        ~held_out & (col("quality") == 1)
    )
    scored_df = score_quality(docs, train_quality(docs, trusted_df))
    return _select_predictions(scored_df, "quality", QUALITY_THRESHOLD, held_out)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold


def _select_predictions(
    scored_df: DataFrame, score_column: str, threshold: float, held_out: Column
) -> DataFrame:
    predictions_df = scored_df.select(
        "doc_id", held_out, score_column, (col(score_column) >= threshold).cast("int")
    )
    return predictions_df.toDF("doc_id", "held_out", "score", "predicted")
