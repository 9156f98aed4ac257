"""Profiling of key paths and value types in raw JSON documents to detect schema drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    create_map,
    flatten,
    from_json,
    greatest,
    inline,
    is_valid_utf8,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    schema_of_variant,
    sequence,
    size,
    struct,
    to_json,
    transform,
    url_decode,
    url_encode,
    when,
)

from airloom.functions.binding import let
from airloom.functions.json_limits import members, decode_nested
from airloom.functions.json_values import is_object, try_cast_variant, with_parsed_json

# Maps Spark type names to JSON scalar types. All other scalars are numbers.
SCALAR_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}
_PATH_TYPES_SCHEMA = "ARRAY<STRUCT<key_path STRING, json_type STRING>>"


def _percent_encode(text: Column) -> Column:
    """Percent-encode `%` and non-ASCII characters in JSON, as variant keys are read with the JVM's default charset."""
    encoded = url_decode(regexp_replace(url_encode(text), "%([89A-F].|25)", "%25$1"))
    escape_pattern = r"\\u(?=0025|005[Cc]|(?!00[0-7])\p{XDigit}{4})"
    ascii_text = regexp_replace(
        replace(encoded, lit("\\\\"), lit("%5C%5C")), escape_pattern, "%u"
    )
    return when(text.rlike(r"[%\\\P{ASCII}]"), ascii_text).otherwise(text)


def _percent_decode(key: Column) -> Column:
    quoted = replace(
        replace(to_json(array(key)), lit("%u"), lit("\\u")), lit("+"), lit("%2B")
    )
    return when(
        key.contains("%"), from_json(url_decode(quoted), "ARRAY<STRING>")[0]
    ).otherwise(key)


def _build_node(path: Column, value: Column) -> Column:
    """Build a struct holding a value, its path, and its immediate object members or array elements."""

    def to_struct(decoded: Column) -> Column:
        child_fields = [
            members(decoded).alias("members"),
            try_cast_variant(decoded, "ARRAY<VARIANT>").alias("elements"),
        ]
        return struct(path.alias("path"), decoded.alias("value"), *child_fields)

    return let(decode_nested(value), to_struct)


def _get_path_type(node: Column) -> Column:
    type_map = create_map(
        *(lit(name) for pair in SCALAR_TYPES.items() for name in pair)
    )
    json_type = (
        when(node["members"].isNotNull(), "object")
        .when(node["elements"].isNotNull(), "array")
        .otherwise(coalesce(type_map[schema_of_variant(node["value"])], lit("number")))
    )
    return struct(node["path"].alias("key_path"), json_type.alias("json_type"))


def _get_children(node: Column) -> Column:
    path = node["path"]
    return coalesce(
        transform(
            node["members"],
            lambda member: _build_node(
                concat_ws(".", path, _percent_decode(member.key)), member.value
            ),
        ),
        transform(
            node["elements"],
            lambda element: _build_node(concat(path, lit("[]")), element),
        ),
        array(),
    )


def _nesting_depth(column: str) -> Column:
    """Return the maximum nesting depth of a JSON text, ignoring brackets inside strings."""

    def update_depth(acc: Column, bracket: Column) -> Column:
        depth = acc.depth + when(bracket.isin("[", "{"), 1).otherwise(-1)
        return struct(depth.alias("depth"), greatest(acc.most, depth).alias("most"))

    brackets = array_remove(
        regexp_extract_all(column, lit(r'"(?:[^"\\]++|\\.)*+"|([\[\]{}])'), 1), ""
    )
    return aggregate(
        brackets,
        struct(lit(0).alias("depth"), lit(0).alias("most")),
        update_depth,
        lambda acc: acc.most,
    )


def _collect_path_types(document: Column, max_depth: Column) -> Column:
    """Collect the path and type of every value in a document, down to `max_depth`."""

    def descend(acc: Column, _: Column) -> Column:
        def visit(nodes: Column) -> Column:
            return struct(
                nodes.alias("nodes"),
                concat(acc.shapes, transform(nodes, _get_path_type)).alias("shapes"),
            )

        return when(
            size(acc.nodes) > 0,
            let(flatten(transform(acc.nodes, _get_children)), visit),
        ).otherwise(acc)

    root_nodes = array(_build_node(lit(None).cast("string"), document))
    initial = struct(
        root_nodes.alias("nodes"), array().cast(_PATH_TYPES_SCHEMA).alias("shapes")
    )
    return aggregate(
        sequence(lit(1), max_depth), initial, descend, lambda acc: acc.shapes
    )


def profile_json_schema(files: DataFrame) -> DataFrame:
    """Return the occurrence count, file count, and first and last seen times for each key path and JSON type.

    Each document is traversed breadth-first within its row, so only partial aggregates per path and type are shuffled.
    """
    texts = files.filter(is_valid_utf8("content")).select(
        "modified_at", _percent_encode(col("content")).alias("text")
    )
    json = col("json")

    def add_file_markers(path_types: Column) -> Column:
        once_per_file = transform(
            array_distinct(path_types),
            lambda entry: entry.withField("is_file", lit(True)),
        )
        return concat(
            transform(path_types, lambda entry: entry.withField("is_file", lit(False))),
            once_per_file,
        )

    exploded = inline(
        when(
            is_object(json),
            let(_collect_path_types(json, _nesting_depth("text")), add_file_markers),
        )
    )
    return (
        with_parsed_json(texts, "text", "json")
        .select("modified_at", exploded)
        .groupBy("key_path", "json_type")
        .agg(
            count_if(~col("is_file")).alias("occurrences"),
            count_if("is_file").alias("files"),
            F.min("modified_at").alias("first_seen"),
            F.max("modified_at").alias("last_seen"),
        )
    )
