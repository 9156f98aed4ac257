import json
from datetime import date

from pyspark.sql.functions import col, lit, struct, unix_micros

from airloom.functions import instants, json_values, names
from tests.support import utc


def evaluate(spark, data_type, inputs, column_fn):
    input_df = spark.createDataFrame(
        [(value,) for value in inputs], f"value {data_type}"
    )
    return dict(
        zip(
            inputs,
            (row[0] for row in input_df.select(column_fn(col("value"))).collect()),
        )
    )


def test_format_iso_includes_fractional_seconds_only_when_nonzero(spark):
    iso_strings = [
        "2025-01-12T01:02:03+00:00",
        "2025-01-12T01:02:03.000450+00:00",
        "1969-12-31T23:59:59.500000+00:00",
        # This wall-clock time falls in a DST gap in the test session's time zone.
        "2024-09-29T03:00:00+00:00",
    ]
    round_tripped = evaluate(
        spark,
        "STRING",
        iso_strings,
        lambda text: instants.format_iso(instants.parse_iso(text)),
    )
    assert list(round_tripped.values()) == iso_strings


def test_parse_iso_requires_valid_timestamp_with_offset(spark):
    expected = {
        "1970-01-01T05:30:00+05:30": 0,
        "1969-12-31T16:00:01-08:00": 1_000_000,
        "1970-01-01T00:00:00.25Z": 250_000,
        "1970-01-01T00:00:00": None,
        "1970-01-01 00:00:00Z": None,
        "2025-02-30T00:00:00Z": None,
        "2025-01-01T24:00:00Z": None,
        "0000-01-01T00:00:00Z": None,
        "1970-01-01T00:00:00Z\n": None,
        "": None,
    }
    assert (
        evaluate(
            spark,
            "STRING",
            expected,
            lambda text: unix_micros(instants.parse_iso(text)),
        )
        == expected
    )


def test_from_epoch_returns_null_when_out_of_range(spark):
    expected = {
        instants.MIN_EPOCH_SECONDS: "0001-01-01T00:00:00",
        instants.MAX_EPOCH_SECONDS: "9999-12-31T23:59:59",
        instants.MIN_EPOCH_SECONDS - 1: None,
        2**63 - 1: None,
    }
    assert (
        evaluate(
            spark,
            "BIGINT",
            expected,
            lambda dt: instants.format_utc_datetime(instants.from_epoch(dt)),
        )
        == expected
    )


def test_weekend_starts_and_ends_at_utc_midnight(spark):
    expected = {
        utc("2025-01-03T23:59:59"): (date(2025, 1, 3), 23, "Vendredi", False, 1, 2025),
        utc("2025-01-04"): (date(2025, 1, 4), 0, "Samedi", True, 1, 2025),
        utc("2025-01-06"): (date(2025, 1, 6), 0, "Lundi", False, 1, 2025),
        None: (None,) * 6,
    }
    actual = evaluate(
        spark,
        "TIMESTAMP",
        expected,
        lambda ts: struct(*instants.calendar_columns(ts).values()),
    )
    assert actual == expected


def test_extracts_date_from_file_name(spark):
    expected = {
        "A_B/A_B_current_20250112T010203Z.json": date(2025, 1, 12),
        "A_history_2024-02-29.json": date(2024, 2, 29),
        "A_history_2025-02-29.json": None,
        "notes.txt": None,
    }
    assert evaluate(spark, "STRING", expected, names.named_day) == expected


def test_append_field_preserves_existing_json_text(spark):
    bodies = ["{}", " { \n} \n", '{"a": 2.0, "b": "{"}', '{"m": "old"}']
    metadata = struct(lit("é").alias("name"), lit(None).cast("string").alias("code"))
    actual = evaluate(
        spark,
        "STRING",
        bodies,
        lambda body: json_values.append_field(body, "m", metadata),
    )

    for body, text in actual.items():
        assert json.loads(text) == {
            **json.loads(body),
            "m": {"name": "é", "code": None},
        }
        assert text.startswith(body.rstrip()[:-1]) and "é" in text
