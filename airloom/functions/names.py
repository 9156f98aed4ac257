"""File naming for raw documents, and API key redaction."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    translate,
)

from airloom.functions.instants import format_utc_datetime


def slug(city: Column | str) -> Column:
    """Replace spaces in a city name with underscores, leaving all other characters unchanged."""
    return replace(city, lit(" "), lit("_"))


def current_file_name(city: Column | str, responded_at: Column | str) -> Column:
    """Build a polled document's file name. It includes the response time to the second, so polling is append-only."""
    return concat(
        slug(city),
        lit("_current_"),
        translate(format_utc_datetime(responded_at), "-:", ""),
        lit("Z.json"),
    )


def history_file_name(city: Column | str, day: Column) -> Column:
    """Build a backfilled document's file name from only the city and day, so a rerun overwrites the same file."""
    return concat(slug(city), lit("_history_"), day.cast("string"), lit(".json"))


def document_path(city: Column | str, name: Column) -> Column:
    return concat(slug(city), lit("/"), name)


def is_document_path(path: Column) -> Column:
    """Return whether a path is exactly one folder deep and ends in .json. Other files are not treated as documents."""
    return path.rlike(r"\A[^/]*/[^/]*\.json\z")


def named_day(name: Column | str) -> Column:
    """Extract the date from a document's file name or path. Return null if it has none."""
    digits = replace(
        regexp_extract(name, r"_(?:current|history)_(\d{4}-?\d\d-?\d\d)", 1), lit("-")
    )
    return regexp_replace(digits, r"(\d{4})(\d\d)(\d\d)", "$1-$2-$3").try_cast("date")


def redact_api_key(text: Column | str) -> Column:
    """Redact the API key, which error messages include as part of the request URL."""
    return regexp_replace(text, r"appid=[^&\s]*", "appid=***")
