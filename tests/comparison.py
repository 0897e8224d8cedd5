"""Helpers for comparing Spark results with DuckDB results and handwritten expected rows."""

import math
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def collect_records(df: DataFrame) -> list[dict]:
    """Collect all rows as plain dictionaries."""
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, *key: str) -> dict:
    """Collect all rows into a dictionary indexed by ``key``, which must be unique."""
    records = collect_records(df)
    records_by_key = {
        row[key[0]] if len(key) == 1 else tuple(row[c] for c in key): row
        for row in records
    }
    assert len(records_by_key) == len(records), f"{key} repeats"
    return records_by_key


def run_duckdb_query(data_dir: str, query: str) -> list[dict]:
    """Run a DuckDB query against the Parquet tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in query:
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
                )
        return connection.sql(query).to_arrow_table().to_pylist()


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, int | float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(found, Mapping) and isinstance(expected, Mapping):
        return list(found) == list(expected) and all(
            _values_match(found[k], expected[k]) for k in found
        )
    if isinstance(found, list) and isinstance(expected, list):
        return len(found) == len(expected) and all(map(_values_match, found, expected))
    return type(found) is type(expected) and found == expected


def _row_sort_key(row: Mapping) -> str:
    return repr(
        [value for value in row.values() if not isinstance(value, float | dict | list)]
    )


def assert_same_rows(
    found: DataFrame | Iterable[dict], expected: DataFrame | Iterable[dict]
):
    """Assert equal columns and rows, ignoring row order, with a 1e-9 relative float tolerance."""
    found, expected = (
        sorted(
            collect_records(rows) if isinstance(rows, DataFrame) else rows,
            key=_row_sort_key,
        )
        for rows in (found, expected)
    )
    assert len(found) == len(expected), f"{len(found)} rows instead of {len(expected)}"
    for row, expected_row in zip(found, expected):
        assert _values_match(
            row, expected_row
        ), f"\nfound    {row}\nexpected {expected_row}"


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan if ``df`` has been collected."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
