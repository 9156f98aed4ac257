"""Strict JSON parsing and type checks using Spark variants, which distinguish a missing key from an explicit null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    is_valid_utf8,
    lit,
    octet_length,
    regexp_replace,
    schema_of_variant,
    to_json,
    try_variant_get,
    when,
)

from airloom.functions.json_limits import fit_to_parser_limits

# JSON shorter than this cannot exceed any parser limit.
_SAFE_JSON_LENGTH = 1000


def _with_strict_json(df: DataFrame, json_col: str, output_col: str) -> DataFrame:
    """Parse `json_col` into `output_col`, rejecting trailing content that Spark's parser would ignore.

    The input is wrapped in an array with its own hash appended as a sentinel. The parser reads the sentinel as the
    second element only if the input is exactly one complete JSON value.
    """
    sentinel = f"xxhash64({json_col})"
    elements = f"try_variant_get(try_parse_json(concat('[', {json_col}, ',', {sentinel}, ']')), '$', 'ARRAY<VARIANT>')"
    is_complete = f"size({output_col}) = 2 AND try_variant_get(get({output_col}, 1), '$', 'BIGINT') = {sentinel} AND is_valid_utf8({json_col})"
    return df.withColumn(output_col, expr(elements)).withColumn(
        output_col, expr(f"if({is_complete}, get({output_col}, 0), NULL)")
    )


def with_parsed_json(
    df: DataFrame, json_col: str, output_col: str, parsed_text: str | None = None
) -> DataFrame:
    """Parse `json_col` into the variant column `output_col`, which is null unless the input is exactly one JSON value.

    Input that fails to parse is rewritten to fit the parser's limits and retried. If `parsed_text` is given, a column
    of that name holds the JSON string that was used.
    """
    # Keep the last value of a duplicate key, as other JSON parsers do. Spark has no per-call option for this.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    needs_retry = (
        col(output_col).isNull()
        & (octet_length(json_col) >= _SAFE_JSON_LENGTH)
        & is_valid_utf8(json_col)
    )
    first_pass_df = _with_strict_json(df, json_col, output_col).withColumn(
        "_rewritten", when(needs_retry, fit_to_parser_limits(json_col))
    )
    result_cols = {output_col: coalesce(output_col, "_second")}
    if parsed_text:
        result_cols[parsed_text] = coalesce("_rewritten", json_col)
    return (
        _with_strict_json(first_pass_df, "_rewritten", "_second")
        .withColumns(result_cols)
        .drop("_rewritten", "_second")
    )


def try_cast_variant(value: Column, data_type: str, path: str = "$") -> Column:
    """Cast the variant value at `path` to `data_type`. Return null if the path is missing or the cast fails."""
    return try_variant_get(value, path, data_type)


def get_field(value: Column, key: str) -> Column:
    """Return an object's field as a variant: SQL null for a missing key, variant null for an explicit null."""
    return try_cast_variant(value, "VARIANT", f"$.{key}")


def is_object(value: Column) -> Column:
    return try_cast_variant(value, "STRUCT<>").isNotNull()


def _is_null_or_type(value: Column, type_pattern: str) -> Column:
    return coalesce(
        schema_of_variant(value).rlike(f"^(VOID|{type_pattern})"), lit(True)
    )


def is_null_or_integer(value: Column) -> Column:
    return _is_null_or_type(value, "BIGINT")


def is_null_or_number(value: Column) -> Column:
    return _is_null_or_type(value, "BIGINT|DECIMAL|DOUBLE")


def is_null_or_string(value: Column) -> Column:
    return _is_null_or_type(value, "STRING")


def append_field(object_text: Column | str, key: str, value: Column) -> Column:
    """Append a struct as the last field of a JSON object string, leaving the existing content unchanged."""
    prefix = regexp_replace(object_text, r"\}\s*\z", "")
    separator = when(prefix.rlike(r"\A\s*\{\s*\z"), "").otherwise(",")
    return concat(
        prefix,
        separator,
        lit(f'"{key}":'),
        to_json(value, {"ignoreNullFields": "false"}),
        lit("}"),
    )
