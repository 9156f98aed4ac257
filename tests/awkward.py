"""Generate small input tables that cover edge cases. All names, values and keys are synthetic."""

import csv
import io
import json
import math
import random
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airloom.schemas import CLEAN_COLUMNS, POLLUTANTS
from airloom.sources.tables import SCHEMAS
from tests.support import utc

CITY_NAMES = [
    ("Alto", "XA"),
    ("Alto", "XB"),
    ("Alto", None),
    ("alto", "XA"),
    ("Alto ", "XA"),
    ("Port Nord", "NA"),
    ("Port_Nord", "NA"),
    ("Véra", "XA"),
    ("Véra", "XA"),
    ('Bay, "Old"', None),
]
# The poles, both sides of the antimeridian, duplicate points, a chain of points 14 km apart, and invalid coordinates.
COORDINATES = [
    *[(10.0, 20.0)] * 6,
    (90.0, 0.0),
    (89.95, 120.0),
    (-90.0, -45.0),
    (0.0, 180.0),
    (0.05, -179.95),
    (-0.5, -0.5),
    *[(10.0 + 0.126 * step, 20.0) for step in range(1, 9)],
    (None, 5.0),
    (91.0, 5.0),
]
CITIES = [
    (
        *(CITY_NAMES[index] if index < len(CITY_NAMES) else (f"Town {index}", "XC")),
        *coords,
    )
    for index, coords in enumerate(COORDINATES)
]
START = utc("2024-12-29")
HOURS = 11 * 24
EDGE_CASE_TIMESTAMPS = [
    utc("1970-01-01"),
    utc("1969-12-31T23:30:00"),
    utc("2024-09-28T14:15:00"),
    utc("2024-02-29T12:00:00"),
]

# Intentionally malformed response bodies and file contents.
MALFORMED_PAYLOADS = [
    "",
    "[]",
    "null",
    "<html></html>",
    '{"list": [',
    '{"list": []} trailing',
    '{"list": null}',
    '{"list": {"dt": 1}}',
    '{"list": [null]}',
    '{"list": [7]}',
    '{"list": [{"dt": 1.5}]}',
    '{"list": [{"dt": "1"}]}',
    '{"list": [{"dt": 253402300800}]}',
    '{"list": [{"dt": 1, "main": null}]}',
    '{"list": [{"dt": 1, "main": {"aqi": 2147483648}}]}',
    '{"list": [{"dt": 1, "components": {"co": true}}]}',
    '{"list": [{"main": null}, {"dt": -1, "components": {"CO": "x", "extra": [[1], {"a.b": false}]}}]}',
]


def _random_measurements(rng, finite=False):
    edge_values = (
        [None, -9999.0, 0.0] if finite else [None, -9999.0, 0.0, math.inf, math.nan]
    )
    values = {
        name: (
            rng.choice(edge_values)
            if rng.random() < 0.04
            else round(rng.lognormvariate(2.5, 1), 1)
        )
        for name in POLLUTANTS
    }
    return {"aqi": rng.choice([None, 0, 1, 2, 3, 4, 4, 4, 5, 5, 6]), **values}


def _random_timestamp(rng, on_the_hour):
    if rng.random() < 0.03:
        return rng.choice(EDGE_CASE_TIMESTAMPS)
    minutes = 0 if on_the_hour else rng.choice([0, 0, 30, 59])
    return START + timedelta(
        hours=rng.randrange(HOURS - 40, HOURS + 10), minutes=minutes
    )


def _random_entry(rng):
    measurements = _random_measurements(rng, finite=True)
    dt = (
        None
        if rng.random() < 0.1
        else int(_random_timestamp(rng, rng.random() < 0.5).timestamp())
    )
    return {
        "main": {"aqi": measurements.pop("aqi")},
        "components": measurements,
        "dt": dt,
    }


def _random_city(rng):
    return (
        CITIES[0]
        if rng.random() < 1 / 3
        else rng.choice([*CITIES, ("Newtown", None, 3.0, 4.0)])
    )


def _city_to_dict(city):
    return dict(zip(("ville", "pays", "lat", "lon"), city))


def _random_landed_at(rng):
    return utc("2025-01-07") + timedelta(
        hours=rng.randrange(0, 120, 6), microseconds=rng.choice([0, 0, 450])
    )


def _generate_star_tables(rng):
    hourly_timestamps = [START + timedelta(hours=hour) for hour in range(HOURS)]
    poll_timestamps = [
        START + timedelta(microseconds=rng.randrange(HOURS * 3600 * 10**6))
        for _ in range(1200)
    ]
    timestamps = [*hourly_timestamps, *poll_timestamps, *EDGE_CASE_TIMESTAMPS]
    weekdays = "Lundi Mardi Mercredi Jeudi Vendredi Samedi Dimanche".split()
    time_ids = rng.sample(range(1, 9000), len(timestamps))
    facts = []
    for city_index in range(len(CITIES) - 1):
        missing_rate = rng.choice([0, 0, 0.1, 0.7])
        first_hour = rng.choice([0, 0, 100, 250])
        for time_index in (
            range(len(timestamps)) if city_index == 0 else range(first_hour, HOURS)
        ):
            if city_index == 0 or rng.random() >= missing_rate:
                stuck_values = (
                    {"pm2_5": 7.5}
                    if city_index % 3 == 1 and 40 <= time_index % 130 < 100
                    else {}
                )
                constant_values = {"no2": 0.3, "nh3": None} if city_index == 2 else {}
                keys = {
                    "fact_id": 3 * len(facts) + 1,
                    "ville_id": 100 - 2 * city_index,
                    "temps_id": time_ids[time_index],
                }
                facts.append(
                    {
                        **keys,
                        **_random_measurements(rng),
                        **stuck_values,
                        **constant_values,
                    }
                )
    # Orphan facts, whose city or time key is missing from the dimension tables.
    facts += [
        {"fact_id": -time_id, "ville_id": 101, "temps_id": time_id, "pm2_5": 500.0}
        for time_id in time_ids[:30]
    ]
    facts.append({"fact_id": 0, "ville_id": 100, "temps_id": 50_000, "pm2_5": 500.0})
    return {
        "dim_ville": [(100 - 2 * index, *city) for index, city in enumerate(CITIES)],
        "dim_temps": [
            (
                time_id,
                ts,
                ts.date(),
                ts.hour,
                weekdays[ts.weekday()],
                ts.weekday() >= 5,
                ts.month,
                ts.year,
            )
            for time_id, ts in zip(time_ids, timestamps)
        ],
        "fact_aqi": facts,
    }


def _answer(rng, requested_at, flawless=False):
    body = json.dumps({"list": [_random_entry(rng) for _ in range(rng.randrange(4))]})
    status = 200
    if not flawless:
        status = rng.choice([200] * 4 + [399, None, None, 429])
        body = rng.choice([body] * 30 + MALFORMED_PAYLOADS)
    error = (
        None
        if status == 200
        else "failed: /now?appid=MADE-UP-1&lat=1 and appid=MADE-UP-2\tappid="
    )
    return (
        requested_at
        + timedelta(seconds=rng.randrange(2), microseconds=rng.choice([0, 450])),
        status,
        body,
        error,
    )


def _generate_responses(rng):
    locations = sorted({coords for coords in COORDINATES if None not in coords})
    run_times = [utc("2025-01-12") + timedelta(hours=hour) for hour in range(3)]
    day_starts = [int(utc(f"2025-01-0{day}").timestamp()) for day in (7, 8, 9)]
    current = [
        (
            run_at,
            attempt,
            *coords,
            *_answer(
                rng,
                run_at + timedelta(minutes=5 * attempt),
                flawless=run_at == run_times[0],
            ),
        )
        for run_at in run_times
        for attempt in (1, 2, 3)
        for coords in locations
    ]
    history = [
        (*coords, start, start + 86400, attempt, *_answer(rng, run_times[0]))
        for start in day_starts
        for attempt in (1, 2, 3, 4)
        for coords in locations
        if rng.random() < 0.8
    ]
    return {
        "current_responses": [(index, *row) for index, row in enumerate(current)],
        "history_responses": [(index, *row) for index, row in enumerate(history)],
    }


def _generate_raw_files(rng):
    files = {}
    for index in range(80):
        city = _random_city(rng)
        slug = city[0].replace(" ", "_")
        current_name = f"current_20250108T00{index // 60:02}{index % 60:02}Z"
        name = rng.choice([f"history_2025-01-0{rng.randrange(6, 10)}", current_name])
        content = {
            "list": [_random_entry(rng) for _ in range(5)],
            "_meta": _city_to_dict(city),
        }
        files[f"{slug}/{slug}_{name}.json"] = json.dumps(content, indent=2)
    files |= {
        f"Broken/{index}.json": text
        for index, text in enumerate(
            [*MALFORMED_PAYLOADS, "{}", '{"_meta": {"ville": 1}}']
        )
    }
    files |= dict.fromkeys(
        ["top.json", "a/b/deep.json", "a/upper.JSON", "a/left.json.tmp"],
        '{"list": [{"dt": 5}]}',
    )
    return [(path, _random_landed_at(rng), content) for path, content in files.items()]


def _generate_documents(rng):
    documents = {}
    for _ in range(120):
        city = _random_city(rng)
        meta = {**_city_to_dict(city), "lon": rng.choice([city[3], 1.5])}
        meta["collected_at"] = rng.choice([None, "soon", "2025-01-08T10:00:00.5+05:30"])
        entries = rng.choice(
            [
                None,
                [],
                [None, {"dt": 10**15}, {"dt": 0}],
                *[[_random_entry(rng) for _ in range(6)]] * 6,
            ]
        )
        coord = rng.choice([None, {"lat": city[2], "lon": city[3]}])
        content = (coord, entries, None if rng.random() < 0.05 else meta)
        documents[f"doc{rng.randrange(60)}.json", _random_landed_at(rng)] = content
    rows = [(*delivery_key, *document) for delivery_key, document in documents.items()]
    return rows + rows[:15]


def _random_reading(rng, seq, finite=False):
    kind = rng.choice(["current", "history"])
    landed_at = _random_landed_at(rng)
    city_name, country, latitude, longitude = _random_city(rng)
    return {
        "seq": seq,
        "kind": kind,
        "landed_at": landed_at,
        "ville": None if landed_at.day == 9 and rng.random() < 0.05 else city_name,
        "pays": country,
        "latitude": rng.choice([latitude] * 6 + [None, 33.0]),
        "longitude": longitude,
        "timestamp_utc": (
            None if rng.random() < 0.03 else _random_timestamp(rng, kind == "history")
        ),
        **_random_measurements(rng, finite),
    }


def _generate_csv_lines(rng):
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, CLEAN_COLUMNS, extrasaction="ignore")
    for seq in range(200):
        if seq % 100 == 0:
            writer.writeheader()
        row = _random_reading(rng, seq, finite=True)
        writer.writerow(
            {
                **row,
                "timestamp_utc": row["timestamp_utc"]
                and row["timestamp_utc"].isoformat(),
            }
        )
    return list(enumerate([*buffer.getvalue().splitlines(), "", "Alto,XA", "," * 14]))


def generate_edge_case_rows(seed=1):
    rng = random.Random(seed)
    catalog_cities = [city for city in CITIES if None not in city[2:]]
    catalog_cities += [catalog_cities[0], ("Alto", "XB", 0.0, 180.0)]
    return {
        **_generate_star_tables(rng),
        **_generate_responses(rng),
        "city_catalog": [(index, *city) for index, city in enumerate(catalog_cities)],
        "raw_files": _generate_raw_files(rng),
        "feed_documents": _generate_documents(rng),
        "reading_rows": [
            _random_reading(rng, seq) for seq in rng.sample(range(5000), 1500)
        ],
        "clean_lines": _generate_csv_lines(rng),
    }


def write_tables(output_dir, rows_by_table):
    """Write every input table as Parquet from dict or tuple rows. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)
