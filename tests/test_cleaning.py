"""Tests for validation, the clean zone rebuild and the CSV format. Malformed files and lines are synthetic."""

import json
import re
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql.functions import array, from_json, inline

from airloom import schemas
from airloom.plans.cleaning import archive, queries, validation
from airloom.plans.cleaning.rebuild import CleanReport, CleanZone
from airloom.plans.quality.census import profile_json_schema
from airloom.sources import clean_csv
from airloom.sources.raw_zone import RawZone, read_raw_folder
from airloom.sources.snapshots import Snapshot
from airloom.sources.tables import read_table
from tests.support import document, raw_files, readings, collect_sorted_rows

FILE_STATUSES = {
    "": "not_json",
    "  ": "not_json",
    '{"list": [': "not_json",
    "{} {}": "not_json",
    "{},{}": "not_json",
    "{},0]": "not_json",
    "{'list': []}": "not_json",
    '{"list": [{"dt": 1, "components": {"co": NaN}}]}': "not_json",
    "null": "not_object",
    "[{}]": "not_object",
    '"{}"': "not_object",
    '{"_meta": null}': "bad_shape",
    '{"_meta": []}': "bad_shape",
    '{"list": null}': "bad_shape",
    '{"list": "[]"}': "bad_shape",
    '{"list": [[]]}': "bad_shape",
    '{"list": [{"dt": 1}, null]}': "bad_shape",
    '{"list": [{"dt": "x"}, {"dt": 1, "components": null}]}': "bad_shape",
    '{"list": [{"dt": "1"}]}': "bad_value",
    '{"list": [{"dt": true}]}': "bad_value",
    '{"list": [{"dt": {}}]}': "bad_value",
    '{"list": [{"dt": 99999999999999999999}]}': "bad_value",
    '{"list": [{"dt": 1, "main": {"aqi": 2.5}}]}': "bad_value",
    '{"list": [{"dt": 1, "components": {"co": "1.5"}}]}': "bad_value",
    '{"_meta": {"ville": 7}}': "bad_value",
    '{"_meta": {"lat": "1"}}': "bad_value",
    " {}\n": "accepted",
    '{"coord": 5, "List": null, "_meta": {"pays": null, "collected_at": 1}}': "accepted",
    '{"list": [{"dt": null, "main": null}, {"components": {"co": "x"}}]}': "accepted",
    '{"list": [{"dt": 0, "main": {"aqi": null}, "components": {"co": 1e3, "pm1": "x"}}]}': "accepted",
    '{"list": null, "list": []}': "accepted",
}


def test_validate_files_assigns_expected_status(spark):
    files = {f"a/{index}.json": content for index, content in enumerate(FILE_STATUSES)}
    statuses = (
        validation.validate_files(raw_files(spark, files))
        .select("path", "status")
        .collect()
    )
    assert {files[path]: status for path, status in statuses} == FILE_STATUSES


def test_validation_keeps_last_meta_field_and_preserves_unicode(spark):
    meta_field = '"_meta": {"ville": "Île \\u00e9 市", "lat": 3, "collected_at": []}'
    prefixes = ["", '"_meta": 5,', '"_meta": {"pays": "XB", "lat": "x"},']
    files = {
        f"a/{index}.json": f"{{{prefix}{meta_field}}}"
        for index, prefix in enumerate(prefixes)
    }
    validated_df = validation.validate_files(raw_files(spark, files))
    assert (
        collect_sorted_rows(validated_df, "_meta.ville", "_meta.pays", "_meta.lat")
        == [("Île é 市", None, 3.0)] * 3
    )


def collect_key_counts(spark, *contents):
    profile_df = profile_json_schema(raw_files(spark, dict(zip("abcdefgh", contents))))
    assert not re.search(
        "Python|Arrow|Pandas",
        profile_df._jdf.queryExecution().executedPlan().toString(),
    )
    return {
        (row.key_path, row.json_type): (row.occurrences, row.files)
        for row in profile_df.collect()
    }


def test_schema_profile_counts_last_value_of_duplicate_key(spark):
    assert collect_key_counts(
        spark,
        '{"a": 1, "a": [[null, true], "x", "y"]}',
        '{"a": NaN}',
        '{"a": ["z"]}',
        "[{}]",
        "{}",
    ) == {
        ("a", "array"): (2, 2),
        ("a[]", "array"): (1, 1),
        ("a[]", "string"): (3, 2),
        ("a[][]", "null"): (1, 1),
        ("a[][]", "boolean"): (1, 1),
    }


def test_schema_profile_preserves_exact_key_names(spark):
    keys = [
        "é市😀",
        "a+b %41 %u0041",
        'back\\slash\\u00e9 "\n',
        "",
        "%folded",
        "%alias",
        "k" * 50_001,
    ]
    payload = {key: {key: 1.5} for key in keys}
    expected = {
        path_and_type: (2, 2)
        for key in keys
        for path_and_type in [(key, "object"), (f"{key}.{key}", "number")]
    }
    assert (
        collect_key_counts(
            spark, json.dumps(payload), json.dumps(payload, ensure_ascii=False)
        )
        == expected
    )


def test_schema_profile_handles_deep_nesting(spark):
    key_counts = collect_key_counts(
        spark, '{"a": ' + "[" * 1_100 + '{"é\\"+": "%"}' + "]" * 1_100 + "}"
    )
    assert set(key_counts) == {*(("a" + "[]" * n, "array") for n in range(1_100))} | {
        ("a" + "[]" * 1_100, "object"),
        ("a" + "[]" * 1_100 + '.é"+', "string"),
    }


def test_oversized_unknown_fields_do_not_fail_validation(spark):
    status_by_field = {
        f'"{"k" * 50_001}" : 1': "accepted",
        f'"n": -{"9" * 1_001}': "accepted",
        f'"deep": {"[" * 1_000}{"]" * 1_000}': "accepted",
        '"deep": ' + '{"]\\"": ' * 3_000 + "1" + "}" * 3_000: "accepted",
        f'"list": [{{"dt": {"9" * 1_001}}}]': "bad_value",
        f'"{"k" * 50_001}\\x": 1': "not_json",
        f'"n": 0{"9" * 1_001}': "not_json",
        f'"deep": {"[" * 1_200}1 2{"]" * 1_200}': "not_json",
        f'"deep": {"[" * 1_200}{"]" * 1_199}': "not_json",
    }
    prefix = document({"dt": 5}, ville="Île").removesuffix("}")
    files_df = raw_files(
        spark,
        {
            f"a/{index}.json": f"{prefix}, {field}}}"
            for index, field in enumerate(status_by_field)
        },
    )
    validated_rows = (
        validation.validate_files(files_df)
        .sort("path")
        .select("status", "_meta.ville", "list.dt")
        .collect()
    )
    assert [row.status for row in validated_rows] == list(status_by_field.values())
    assert all(
        row[1:] == ("Île", [5]) for row in validated_rows if row.status == "accepted"
    )


def test_read_raw_folder_includes_hidden_empty_and_special_character_files(
    spark, tmp_path
):
    files = {
        "_Lead/_Lead_history_2025-01-01.json": document({"dt": 0}, ville=" Lead"),
        ".dot/.dot_history_2025-01-01.json": document({"dt": 0}, ville=".dot"),
        "A:B/A:B_history_2025-01-01.json": document({"dt": 0}, ville="A:B"),
        "[a]*{b}?#/empty.json": "",
    }
    for path, content in files.items():
        (tmp_path / "files" / path).parent.mkdir(parents=True)
        (tmp_path / "files" / path).write_text(content)
    files_df = read_raw_folder(spark, str(tmp_path / "files"))
    raw_zone = RawZone(spark, str(tmp_path / "raw"))
    clean_zone = CleanZone(spark, str(tmp_path / "clean"))
    archive.archive_files(files_df, raw_zone)
    assert dict(collect_sorted_rows(raw_zone.files(), "path", "content")) == files
    clean_zone.rebuild(files_df)
    assert collect_sorted_rows(clean_zone.readings(), "ville") == [
        (" Lead",),
        (".dot",),
        ("A:B",),
    ]
    assert collect_sorted_rows(clean_zone.quarantine()) == [
        ("[a]*{b}?#/empty.json", "not_json", "")
    ]


def test_rebuild_converts_multiline_json_to_sorted_csv(spark, tmp_path):
    folder = tmp_path / "raw files"
    files = {
        "Alto/Alto_current_1.json": document(
            {"dt": 60, "main": {"aqi": 1}, "components": {"co": 9}}, {"dt": 0}
        ),
        "Alto/Alto_history_1.json": document(
            {"dt": 60, "components": {"co": 7}}, {"dt": 60, "components": {"co": 3}}
        ),
        "Bay_é%20/b.json": document({"dt": 0}, ville='Bay, "é" ', coord={"lat": 5}),
        "Nameless/c.json": '{"list": [{"dt": 0}]}',
        "Alto/half_good.json": document({"dt": 5}, {"dt": 6, "main": None}),
        "Alto/old/stray.json": document({"dt": 7}),
    }
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_text(content, "utf-8")
    files_df = read_raw_folder(spark, f"{folder}/")
    assert dict(collect_sorted_rows(files_df, "path", "content")) == files

    zone = CleanZone(spark, str(tmp_path / "clean"))
    assert zone.rebuild(files_df) == CleanReport(
        4, 2, "1970-01-01T00:00:00+00:00", "1970-01-01T00:01:00+00:00"
    )
    (csv_file,) = Path(zone.csv_path).glob("*.csv")
    assert csv_file.read_text("utf-8").splitlines() == [
        clean_csv.HEADER,
        "Alto,XA,,,1970-01-01T00:00:00+00:00,,,,,,,,,",
        '"Bay, ""é"" ",XA,,,1970-01-01T00:00:00+00:00,,,,,,,,,',
        ",,,,1970-01-01T00:00:00+00:00,,,,,,,,,",
        "Alto,XA,,,1970-01-01T00:01:00+00:00,,3.0,,,,,,,",
    ]
    assert collect_sorted_rows(zone.quarantine()) == [
        ("Alto/half_good.json", "bad_shape", files["Alto/half_good.json"])
    ]


def read_exported_rows(spark, path):
    return collect_sorted_rows(
        clean_csv.parse_lines(clean_csv.read_lines(spark, str(path))),
        "ville",
        "pays",
        "status",
    )


def test_empty_or_failed_rebuild_preserves_previous_output(
    spark, tmp_path, monkeypatch
):
    zone = CleanZone(spark, str(tmp_path))
    zone.rebuild(raw_files(spark, {"a/b.json": document({"dt": 1})}))
    previous_output = read_exported_rows(spark, zone.csv_path), collect_sorted_rows(
        zone.readings()
    )
    for files in ({}, {"a/b.json": document(), "a/c.json": "["}):
        assert zone.rebuild(raw_files(spark, files)).rows == 0
    monkeypatch.setattr(Snapshot, "publish", lambda snapshot: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        zone.rebuild(raw_files(spark, {"a/b.json": document({"dt": 1}, ville="Bay")}))
    assert (
        read_exported_rows(spark, zone.csv_path),
        collect_sorted_rows(zone.readings()),
    ) == previous_output


def test_export_overwrites_only_previous_export(spark, tmp_path):
    zone = CleanZone(spark, str(tmp_path / "clean"), str(tmp_path / "handover"))
    for ville in ("Alto", "Bay"):
        zone.rebuild(raw_files(spark, {"a/b.json": document({"dt": 1}, ville=ville)}))
        assert read_exported_rows(spark, tmp_path / "handover") == [(ville, "XA", "ok")]
    with pytest.raises(FileExistsError):
        clean_csv.stage_export(zone.readings(), str(tmp_path))


def test_csv_round_trip_preserves_special_characters_in_names(
    spark, settings, tmp_path
):
    settings("spark.sql.files.maxPartitionBytes", "3000")
    names = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product('a \r\n",', repeat=length)
    ]
    names += [f"x\n{line('Forged')}\n", f"{line('')}\n", f"\n{clean_csv.HEADER}\n"]
    cities = [(name, pays) for name in names for pays in ("XA", name)]
    readings_df = readings(
        spark, *({"ville": ville, "pays": pays} for ville, pays in cities)
    )
    clean_csv.write_clean_csv(readings_df.coalesce(2), str(tmp_path / "csv"))
    assert read_exported_rows(spark, tmp_path / "csv") == sorted(
        ((*city, "ok") for city in cities), key=repr
    )


def test_unterminated_quote_does_not_corrupt_other_records(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "\r\n".join(['"Cut, ', line(), line('"Two\r\nLines"'), ""]), newline=""
    )
    assert read_exported_rows(spark, tmp_path) == [
        ("Alto", "NA", "ok"),
        ("Two\r\nLines", "NA", "ok"),
        (None, None, "bad_fields"),
    ]


def line(ville="Alto", at="2025-01-01T00:00:00Z", aqi="2", co="1"):
    return f"{ville},NA,1,2,{at},{aqi},{co},,,,,,,"


def test_parse_lines_assigns_expected_status(spark):
    expected = {
        line(aqi="2.0", co="-1.5e2"): ("ok", "Alto", 2, -150.0),
        line(ville='"a ""b"", c\\"', co='".5"'): ("ok", 'a "b", c\\', 2, 0.5),
        line(ville=" #x ", aqi=""): ("ok", " #x ", None, 1.0),
        line(ville=f'"{"," * 30000}"'): ("ok", "," * 30000, 2, 1.0),
        line(ville="#x"): ("ok", "#x", 2, 1.0),
        line(ville='""', co='""'): ("ok", None, 2, None),
    }
    invalid_lines = {
        "bad_fields": [
            line() + ",",
            line()[:-1],
            " ",
            line(ville='"open'),
            line(at="never") + ",",
            "," * 30000,
        ],
        "bad_time": [line(at=""), line(at="2025-13-01T00:00:00Z", co="x")],
        "bad_number": [
            line(aqi="2.5"),
            line(aqi="3e10"),
            *(line(co=text) for text in ("low", "NaN", "1d", " 1", "-")),
        ],
    }
    expected |= {
        text: (status, None, None, None)
        for status, texts in invalid_lines.items()
        for text in texts
    }
    lines_df = spark.createDataFrame(
        list(enumerate([*expected, "", clean_csv.HEADER])), schemas.CSV_LINE_SCHEMA
    )
    parsed_df = clean_csv.parse_lines(lines_df).select(
        "line", "status", "ville", "aqi", "co"
    )
    assert {row[0]: row[1:] for row in parsed_df.collect()} == expected


def test_lines_are_numbered_across_files_and_splits(spark, settings, tmp_path):
    settings("spark.sql.files.maxPartitionBytes", "200")
    (tmp_path / "a.csv").write_text("".join(f"{number}\r\n" for number in range(1, 40)))
    (tmp_path / "b.csv").write_text("".join(f"{number}\n" for number in range(40, 400)))
    assert dict(clean_csv.read_lines(spark, str(tmp_path)).collect()) == {
        n: str(n) for n in range(1, 400)
    }


def test_archiving_is_idempotent_and_rejects_changed_content(spark, tmp_path):
    zone = RawZone(spark, str(tmp_path))
    files = {"a/empty.json": "", "stray": "é\r\n ", "a/twin.json": ""}
    for _ in range(2):
        archive.archive_files(raw_files(spark, files), zone)
    with pytest.raises(archive.ArchiveError):
        archive.archive_files(raw_files(spark, {"stray": "changed", "new": ""}), zone)
    assert collect_sorted_rows(zone.files(), "path", "content") == sorted(files.items())


def test_json_round_trip_preserves_documents(spark, awkward_tables):
    exported_df = queries.json_roundtrip(spark, awkward_tables)
    decoded_df = exported_df.select(
        "source_name",
        "landed_at",
        inline(array(from_json("json_text", schemas.DOCUMENT_SCHEMA))),
    )
    assert collect_sorted_rows(decoded_df) == collect_sorted_rows(
        read_table(spark, awkward_tables, "feed_documents").distinct()
    )

    def assert_no_null_fields(fields):
        assert None not in fields.values()
        return fields

    for (text,) in collect_sorted_rows(exported_df, "json_text"):
        assert "\\u" not in text
        json.loads(text, object_hook=assert_no_null_fields)
