"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

from collections import Counter
from pathlib import Path

import duckdb

from wardbook.jobs import get_sql_statement
from wardbook.sources.schemas import TABLE_SCHEMAS


def comparable(value):
    """Return a hashable form: rows, structs and lists become tuples, and floats keep 12 significant digits."""
    if isinstance(value, float):
        return float(f"{value:.12g}")
    if isinstance(value, dict):
        return tuple(map(comparable, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(comparable, value))
    return value


def rows(df, *columns):
    """Collect the rows as a sorted list of tuples, optionally selecting only the given columns."""
    collected = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, collected),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_single_row(df):
    (row,) = df.collect()
    return row.asDict()


def run_duckdb(data_dir, sql):
    """Run a DuckDB query over the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_same_rows(actual, expected):
    actual = Counter(map(comparable, actual))
    expected = Counter(map(comparable, expected))
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (unexpected[:3], missing[:3]) == ([], [])


def assert_matches_statement(result_df, job, data_dir):
    """Assert that a job's result matches its reference SQL run over `data_dir`, and return the row count."""
    columns, expected = run_duckdb(data_dir, get_sql_statement(job))
    assert result_df.columns == columns
    assert_same_rows(result_df.collect(), expected)
    return len(expected)
