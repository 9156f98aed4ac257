"""Column groups and schema definitions for every layer.

Columns use the French names familiar to warehouse users: ville (city), pays (country), nom (name), temps (time),
heure (hour), jour_semaine (weekday), mois (month) and annee (year).
"""

# Pollutant concentrations reported by the API, in micrograms per cubic metre. All tables use this column order.
POLLUTANTS = ("co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3")
MEASURES = ("aqi", *POLLUTANTS)
COORDINATES = ("latitude", "longitude")
CALENDAR_COLUMNS = ("date", "heure", "jour_semaine", "est_weekend", "mois", "annee")

CITY_KEY = ("ville", "pays")
READING_KEY = (*CITY_KEY, "timestamp_utc")
CLEAN_COLUMNS = (*CITY_KEY, *COORDINATES, "timestamp_utc", *MEASURES)

DIM_CITY_KEY = ("nom", "pays")
STORED_READING_COLUMNS = (*DIM_CITY_KEY, *COORDINATES, "timestamp_utc", *MEASURES)
FACT_KEY = ("ville_id", "temps_id")

POLLUTANT_FIELDS = ", ".join(f"{name} DOUBLE" for name in POLLUTANTS)
MEASURE_FIELDS = f"aqi INT, {POLLUTANT_FIELDS}"

LOCATION_FIELDS = "ville STRING, pays STRING, lat DOUBLE, lon DOUBLE"
CATALOG_SCHEMA = f"entry_no BIGINT, {LOCATION_FIELDS}"

RESPONSE_FIELDS = (
    "answered_at TIMESTAMP, http_status INT, body STRING, error_text STRING"
)
CURRENT_RESPONSE_SCHEMA = f"call_id BIGINT, run_at TIMESTAMP, attempt INT, lat DOUBLE, lon DOUBLE, {RESPONSE_FIELDS}"
HISTORY_RESPONSE_SCHEMA = f"call_id BIGINT, lat DOUBLE, lon DOUBLE, start_epoch BIGINT, end_epoch BIGINT, attempt INT, {RESPONSE_FIELDS}"

RAW_FILE_SCHEMA = "path STRING, modified_at TIMESTAMP, content STRING"
ENTRIES_TYPE = f"ARRAY<STRUCT<main STRUCT<aqi INT>, components STRUCT<{POLLUTANT_FIELDS}>, dt BIGINT>>"
META_TYPE = f"STRUCT<{LOCATION_FIELDS}, collected_at STRING>"
DOCUMENT_SCHEMA = (
    f"coord STRUCT<lon DOUBLE, lat DOUBLE>, list {ENTRIES_TYPE}, _meta {META_TYPE}"
)
DELIVERED_DOCUMENT_SCHEMA = (
    f"source_name STRING, landed_at TIMESTAMP, {DOCUMENT_SCHEMA}"
)

CLEAN_SCHEMA = f"ville STRING, pays STRING, latitude DOUBLE, longitude DOUBLE, timestamp_utc TIMESTAMP, {MEASURE_FIELDS}"
READING_ROW_SCHEMA = f"seq BIGINT, kind STRING, landed_at TIMESTAMP, {CLEAN_SCHEMA}"
CSV_LINE_SCHEMA = "line_no BIGINT, line STRING"

DIM_VILLE_SCHEMA = (
    "ville_id BIGINT, nom STRING, pays STRING, latitude DOUBLE, longitude DOUBLE"
)
DIM_TEMPS_SCHEMA = (
    "temps_id BIGINT, timestamp_utc TIMESTAMP, date DATE, heure INT, jour_semaine STRING, est_weekend BOOLEAN, "
    "mois INT, annee INT"
)
FACT_AQI_SCHEMA = f"fact_id BIGINT, ville_id BIGINT, temps_id BIGINT, {MEASURE_FIELDS}"
