"""Helpers for comparing query results and building small test inputs."""

import json
import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa

from airloom import schemas


def connect_duckdb(tables_dir):
    """Return a DuckDB connection with a view for each Parquet table in `tables_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(tables_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def _sorted_rows(table, columns):
    def to_python_values(column):
        return (
            column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        ).to_pylist()

    def sort_key(row):
        return [
            f"{value + 0.0:.5e}" if isinstance(value, float) else repr(value)
            for value in row
        ]

    return sorted(
        zip(*(to_python_values(table[name]) for name in columns)), key=sort_key
    )


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables match on the columns of `expected`, ignoring row order."""
    columns = sorted(
        expected.column_names,
        key=lambda name: pa.types.is_floating(expected[name].type),
    )
    assert [actual[name].type for name in columns] == [
        expected[name].type for name in columns
    ], columns
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual, columns), _sorted_rows(expected, columns)
    ):
        assert actual_row == expected_row or all(
            map(_values_equal, actual_row, expected_row)
        ), f"{columns}: {actual_row} instead of {expected_row}"


def assert_matches_sql(result_df, tables_dir, sql):
    assert_same_rows(
        result_df.toArrow(), connect_duckdb(tables_dir).sql(sql).to_arrow_table()
    )


def collect_sorted_rows(df, *columns):
    """Collect the given columns (all by default) as row tuples sorted by `repr`."""
    return sorted(map(tuple, df.select(*(columns or df.columns)).collect()), key=repr)


def utc(iso_timestamp):
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def readings(spark, *rows):
    """Build a readings DataFrame from dicts of overrides. `at` is an ISO timestamp; `seq` defaults to the row index."""
    defaults = {
        "kind": "current",
        "landed_at": utc("2025-01-10"),
        "ville": "Alto",
        "pays": "XA",
        "latitude": 1.0,
    }
    records = [
        {
            **defaults,
            "longitude": 2.0,
            "seq": seq,
            "timestamp_utc": utc(row.get("at", "2025-01-01")),
            **row,
        }
        for seq, row in enumerate(rows)
    ]
    return spark.createDataFrame(records, schemas.READING_ROW_SCHEMA)


def document(*entries, ville="Alto", **extra_fields):
    return json.dumps(
        {
            "list": list(entries),
            "_meta": {"ville": ville, "pays": "XA"},
            **extra_fields,
        },
        indent=2,
    )


def raw_files(spark, contents_by_path, modified_at="2025-01-10"):
    return spark.createDataFrame(
        [(path, utc(modified_at), text) for path, text in contents_by_path.items()],
        schemas.RAW_FILE_SCHEMA,
    )
