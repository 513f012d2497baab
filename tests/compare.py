"""Helpers for comparing a DataFrame with expected rows, ignoring row order."""

import csv
import datetime
import json
from decimal import Decimal
from pathlib import Path

import duckdb

_SCALAR_TYPES = (type(None), bool, int, float, str, Decimal, datetime.date)


def assert_rows(actual_df, *expectations):
    """Assert that rows match in any order. Expected values are exact scalars or matchers such as ``pytest.approx``."""
    actual = [tuple(row) for row in actual_df.collect()]
    for expected in expectations:
        _assert_rows_match(actual_df.columns, actual, [tuple(row) for row in expected])


def _assert_rows_match(columns, actual, expected):
    assert all(len(row) == len(columns) for row in expected), columns
    exact_indices = [
        i
        for i in range(len(columns))
        if all(isinstance(row[i], _SCALAR_TYPES) for row in expected)
    ]

    def row_key(row):
        """Convert values to strings so that NaN equals NaN, while -0.0 differs from 0.0 and True from 1."""
        return [
            f"{row[i] + 0:.2f}" if isinstance(row[i], Decimal) else repr(row[i])
            for i in exact_indices
        ]

    for got, want in zip(sorted(actual, key=row_key), sorted(expected, key=row_key)):
        matchers_pass = all(
            want[i] == got[i] for i in range(len(got)) if i not in exact_indices
        )
        assert (
            row_key(got) == row_key(want) and matchers_pass
        ), f"{columns}\n got {got}\nwant {want}"
    assert len(actual) == len(expected)


def collect_sorted_rows(df, *columns):
    """Collect a small DataFrame as a sorted list of tuples."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=repr
    )


def read_json_lines(directory):
    """Read all records from a directory of JSON Lines part files without Spark."""
    return [
        json.loads(line)
        for path in Path(directory).rglob("part-*")
        for line in path.read_bytes().splitlines()
    ]


def read_csv_rows(path):
    """Read the header and rows of a CSV file without Spark."""
    with open(path, newline="", encoding="utf-8") as csv_file:
        return list(csv.reader(csv_file))


def query_duckdb(query, directory):
    """Run a DuckDB query over the Parquet tables in a directory and return its rows."""
    with duckdb.connect() as connection:
        for path in Path(directory).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).fetchall()
