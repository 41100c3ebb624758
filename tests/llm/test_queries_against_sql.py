"""Check that queries with a SQL equivalent match the reference SQL run in DuckDB."""

import math

import pytest

from signalframe.llm import queries, queries_sql
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, documents

REFERENCE_SQL = {
    queries.nearest_embeddings: queries_sql.NEAREST_EMBEDDINGS,
    queries.repeated_substrings: queries_sql.SUBSTRING_DEDUP_WORDS_KEPT,
}


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    texts = [
        *EDGE_CASE_TEXTS,
        "w " * 13,
        "\x0b first\x0c" + "w\r\n" * 14 + "la\xa0st\x85 \t",
    ]
    documents(spark, list(enumerate(texts))).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    vectors = [
        [0.5, -0.01],
        [0.5, -0.01],
        None,
        [None, 1.0],
        [math.nan, 0.0],
        [math.inf, 0.0],
    ] * 2
    rows = [(10 * i, vector) for i, vector in enumerate(vectors)]
    embeddings = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    embeddings.write.parquet(f"{data_dir}/embeddings.parquet")
    return str(data_dir)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(query(spark, data_dir), run_sql(REFERENCE_SQL[query], data_dir))
