"""Tests that corpus queries run through the CLI match their SQL equivalents in DuckDB."""

import duckdb
import pytest

from boardcast.llm import __main__ as command_line
from boardcast.llm import queries_sql
from boardcast.sources.versions import resolve_current_folder
from tests.comparison import assert_same_rows


@pytest.mark.parametrize(
    "name, table, statement",
    [
        ("substring_dedup", "documents", queries_sql.SUBSTRING_DEDUP),
        ("exact_top_k", "embeddings", queries_sql.EXACT_TOP_K),
    ],
    ids=["substring_dedup", "exact_top_k"],
)
def test_query_matches_duckdb_on_sample_tables(
    spark, medium, tmp_path, monkeypatch, name, table, statement
):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    command_line.main([name, "--source", medium, "--output", str(tmp_path)])
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW {table} AS FROM '{medium}/{table}.parquet'")
        expected = connection.sql(statement).to_arrow_table().to_pylist()
    assert expected
    assert_same_rows(
        spark.read.parquet(f"{resolve_current_folder(spark, str(tmp_path))}/{name}"),
        expected,
    )
