from random import Random

from pyspark.sql.functions import col, length

import corpus_pipeline
from signalframe.llm.prefix_bpe import PrefixBpe, decode_ids
from signalframe.llm.queries import BYTE_VOCABULARY
from signalframe.llm.shuffles import saved
from signalframe.llm.tokenizing import vocabulary_path
from tests.llm.corpus import (
    documents,
    in_order,
    generate_text,
    with_conflicting_columns,
)


def write_tables(spark, data_dir, rows=(), labels=(), items=()):
    tables = {
        "documents": documents(spark, list(rows)).withColumn("n_chars", length("text")),
        "labels": spark.createDataFrame(list(labels), "doc_id bigint, toxic int"),
        "benchmark": spark.createDataFrame(list(items), "item_id bigint, text string"),
    }
    for name, df in tables.items():
        with_conflicting_columns(df).write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    rng = Random(25)
    clean = {
        doc_id: f"{generate_text(rng, 40)}.\n{generate_text(rng, 40)}."
        for doc_id in range(200)
    }
    # The toxic phrase is synthetic test data.
    toxic = {
        doc_id: f"{generate_text(rng, 20)}, you nitwit." for doc_id in range(200, 230)
    }
    benchmark_text = generate_text(rng, 40, 50_000)
    unique_line = generate_text(rng, 30)
    edge_cases = {
        300: clean[0],
        301: f"{unique_line}\n{clean[1]}",
        302: clean[2].upper(),
        304: None,
        305: "",
    }
    edge_cases |= {
        303: f"{generate_text(rng, 50)} {benchmark_text} end",
        None: generate_text(rng, 30),
    }
    rows = [*(clean | toxic | edge_cases).items(), (5, clean[5])]
    labels = [(doc_id, int(doc_id in toxic)) for doc_id in range(225)]
    data_dir = write_tables(spark, tmp_path, rows, labels, [(1, benchmark_text)])

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs
        docs = saved(stage(spark, docs, data_dir))
        assert docs.dtypes == input_df.dtypes
        assert docs.filter("n_chars != length(text)").isEmpty()
        dropped_df = input_df.select("doc_id").exceptAll(docs.select("doc_id"))
        dropped_ids.append(sorted(row.doc_id for row in dropped_df.collect()))
    assert dropped_ids == [list(toxic), [300], [5, 302, 305], [303]]

    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    decoded = decode_ids(encoded, PrefixBpe.load(vocabulary_path(BYTE_VOCABULARY)))
    texts = decoded.select("doc_id", col("decoded").cast("string")).collect()
    assert in_order(texts) == in_order(
        (clean | {301: unique_line, 304: "", None: edge_cases[None]}).items()
    )


def test_empty_tables_produce_no_tokens(spark, tmp_path):
    tokens = corpus_pipeline.run(spark, write_tables(spark, tmp_path))
    assert tokens.columns == ["doc_id", "ids", "n_tokens"] and tokens.isEmpty()
