"""Read and write the clean table as CSV: a header, 14 columns, ISO-8601 timestamps and empty fields for nulls."""

import re
import uuid
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat_ws,
    explode,
    from_csv,
    ifnull,
    inline_outer,
    isnan,
    lead,
    left,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    octet_length,
    replace,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from airloom.functions.instants import format_iso, parse_iso
from airloom.operators.numbering import number_rows
from airloom.schemas import CITY_KEY, CLEAN_COLUMNS, COORDINATES, MEASURES
from airloom.sources.files import HadoopFileSystem, require_path
from airloom.workspace import materialize_as_table

HEADER = ",".join(CLEAN_COLUMNS)
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Spark's cast also accepts whitespace, NaN and Java type suffixes. This pattern restricts it to plain numbers.
NUMERIC_CHARS_PATTERN = r"\A[-+.0-9eE]*\z"
NUMERIC_COLUMNS = (*COORDINATES, *MEASURES)
# Above this many fields, Spark's CSV parser fails the job instead of marking the record as corrupt.
PARSER_MAX_COLUMNS = 20_480
_EXPORT_FILE_PATTERN = re.compile(r"\.?(part-.*\.csv|_SUCCESS)(\.crc)?")

_QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'
_FIELD_PATTERN = f'(?:"{_QUOTED_TEXT_PATTERN}"|(?!")[^,]*+)'
_RECORD_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(CLEAN_COLUMNS) - 1}}}\z"
)
_ENDS_IN_QUOTES_PATTERN = rf'\A(?:{_FIELD_PATTERN},)*+"{_QUOTED_TEXT_PATTERN}\z'
_STARTS_IN_QUOTES_PATTERN = rf'\A{_QUOTED_TEXT_PATTERN}"(?:,{_FIELD_PATTERN})*+\r?\z'


def write_clean_csv(readings: DataFrame, output_dir: str) -> None:
    """Write CSV files to a new directory. Each has a header, and reading them in name order preserves row order.

    NaN is written as an empty field and infinity as 1e999, so that every line can be parsed back.
    """
    numeric_exprs = {
        name: when(
            ~isnan(name),
            replace(col(name).cast("string"), lit("Infinity"), lit("1e999")),
        )
        for name in NUMERIC_COLUMNS
    }
    formatted_df = readings.select(*CLEAN_COLUMNS).withColumns(
        {**numeric_exprs, "timestamp_utc": format_iso("timestamp_utc")}
    )
    formatted_df.write.options(header=True, **CSV_OPTIONS).csv(output_dir)


def stage_export(readings: DataFrame, path: str) -> str:
    """Stage an export next to `path` and return the staging path. Fail if `path` contains non-export files."""
    if not all(
        map(
            _EXPORT_FILE_PATTERN.fullmatch,
            HadoopFileSystem(readings.sparkSession, path).names(path),
        )
    ):
        raise FileExistsError(f"{path} holds something other than an export")
    staging_path = f"{path.rstrip('/')}.versions/{uuid.uuid4().hex}"
    write_clean_csv(readings, staging_path)
    return staging_path


def publish_export(spark: SparkSession, staging_path: str, path: str) -> None:
    """Move a staged export to `path`, keeping the previous export under `path`.versions."""
    fs = HadoopFileSystem(spark, path)
    backup_path = f"{staging_path}-replaced"
    if fs.exists(path):
        fs.move_to_new(path, backup_path)
    try:
        fs.move_to_new(staging_path, path)
    except Exception:
        if fs.exists(backup_path):
            fs.move_to_new(backup_path, path)
        raise


def _find_multiline_records(lines: DataFrame) -> DataFrame:
    """Return the `first` and `last` line numbers of each record that has line breaks inside quotes.

    Only those two lines have an odd number of quotes. Successive unbalanced lines are paired greedily when one opens a
    quoted field and the next closes it, so a line truncated inside quotes does not consume the rest of its file.
    """
    line = col("line")
    file_window = Window.partitionBy("file_path").orderBy("line_no")
    quote_count = octet_length(line) - octet_length(replace(line, lit('"')))
    quote_flags = [
        line.rlike(_ENDS_IN_QUOTES_PATTERN).alias("opens"),
        line.rlike(_STARTS_IN_QUOTES_PATTERN).alias("closes"),
    ]
    unbalanced_df = lines.filter(quote_count % 2 == 1).select(
        "file_path", "line_no", *quote_flags
    )
    matches_next = col("opens") & lead("closes", default=False).over(file_window)
    unbalanced_df = unbalanced_df.withColumns(
        {
            "last": lead("line_no").over(file_window),
            "fits": matches_next,
            "nth": row_number().over(file_window),
        }
    )
    run_length = col("nth") - zeroifnull(
        F.max(when(~col("fits"), col("nth"))).over(file_window)
    )
    return (
        unbalanced_df.withColumn("pairs", run_length % 2 == 1)
        .filter("pairs")
        .select(col("line_no").alias("first"), "last")
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file, or a directory of them in name order, as one `line` per record with its starting `line_no`.

    Supports multiline quoted fields while still splitting large files across tasks.
    """
    lines = spark.read.text(
        require_path(spark, path, "clean CSV"), lineSep="\n"
    ).select(
        col("value").alias("line"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("place"),
    )
    lines = number_rows(
        lines, "line_no", ["file_path", "file_block_start", "place"]
    ).rows
    multiline_ranges = materialize_as_table(_find_multiline_records(lines))
    records = lines.select("line_no", "line")
    if not multiline_ranges.isEmpty():
        parts = multiline_ranges.select(
            "first", explode(sequence("first", "last")).alias("line_no")
        )
        record_text = array_join(
            sort_array(collect_list(struct("line_no", "line")))["line"], "\n"
        )
        multiline_records = (
            records.join(parts, "line_no").groupBy("first").agg(record_text)
        )
        records = records.join(parts, "line_no", "left_anti").union(multiline_records)
    line = col("line")
    return records.withColumn(
        "line", when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into a `status` and the 14 typed columns, skipping empty lines and headers.

    The status is the first match among bad_fields, bad_time, bad_number and ok; values are null unless it is ok.
    Fields are cast here rather than by the CSV reader, which would reject an AQI written as 2.0, accept a timestamp
    without an offset, and not report which field was invalid.
    """
    text_schema = ", ".join(f"{name} STRING" for name in (*CLEAN_COLUMNS, "misfit"))
    comma_count = octet_length("line") - octet_length(replace("line", lit(",")))
    safe_line = when(
        (comma_count < PARSER_MAX_COLUMNS) | col("line").rlike(_RECORD_PATTERN),
        col("line"),
    ).otherwise("too many")
    record = from_csv(
        safe_line, text_schema, {**CSV_OPTIONS, "columnNameOfCorruptRecord": "misfit"}
    )
    # Wrap from_csv in a generator so that predicate pushdown does not duplicate it in downstream filters.
    fields_df = lines.filter(~col("line").isin("", HEADER)).select(
        "line_no", "line", inline_outer(array(record))
    )

    numeric_exprs = {name: col(name).try_cast("double") for name in NUMERIC_COLUMNS}
    all_casts_valid = reduce(
        and_,
        (
            cast.isNotNull() | (ifnull(name, lit("")) == "")
            for name, cast in numeric_exprs.items()
        ),
    )
    typed_df = fields_df.withColumns(
        {
            **numeric_exprs,
            **{name: nullif(name, lit("")) for name in CITY_KEY},
            "timestamp_utc": parse_iso(col("timestamp_utc")),
            "numbers_fit": all_casts_valid
            & concat_ws("", *NUMERIC_COLUMNS).rlike(NUMERIC_CHARS_PATTERN),
        }
    )
    aqi_int = col("aqi").try_cast("int")
    status = (
        when(col("misfit").isNotNull(), "bad_fields")
        .when(col("timestamp_utc").isNull(), "bad_time")
        .when(~(col("numbers_fit") & aqi_int.eqNullSafe(col("aqi"))), "bad_number")
        .otherwise("ok")
    )
    value_cols = [
        when(col("status") == "ok", col(name)).alias(name) for name in CLEAN_COLUMNS
    ]
    return typed_df.withColumns({"status": status, "aqi": aqi_int}).select(
        "line_no", "line", "status", *value_cols
    )
