"""Workarounds for Spark's JSON parser limits: 50,000-character keys, 1,000-digit numbers and 1,000 nesting levels.

`fit_to_parser_limits` rewrites valid JSON that exceeds them so that it parses; invalid JSON stays invalid. Long numbers
are converted to doubles. Long keys are replaced by an alias, with the original stored in a sibling member, and every
500th nesting level is encoded as a string. Use `members` to restore the keys and `decode_nested` to restore the nesting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    map_entries,
    parse_json,
    replace,
    transform,
    try_variant_get,
    url_decode,
    when,
)

from airloom.functions.binding import let

# The rewrite is part of every plan that parses JSON, so it is written in SQL, which builds it in a single call.
_TOKEN_PATTERN = (
    r'(?s)"(?:[^"\\]++|\\.)*+"(?:[ \t\r\n]*+:)?|[-0-9][-+.0-9eE]*+|[^"\[\]{}0-9-]++|.'
)
_KEY_PATTERN = r'\A"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"\s*:\z'
_NUMBER_PATTERN = r"\A-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?\z"
_SPELLING = "%spelling"
_ALIAS = "%alias"
_FOLDED = "%folded"
_MAX_NESTING_DEPTH = 500

_SHORTEN_TOKEN_SQL = f"""CASE
    WHEN octet_length(token) < 500 THEN token
    WHEN token RLIKE r'{_NUMBER_PATTERN}' THEN replace(string(double(token)), 'Infinity', '1e999')
    WHEN token RLIKE r'{_KEY_PATTERN}' THEN transform(
        array(btrim(token, ': \\t\\r\\n')),
        key -> concat('"{_SPELLING}', md5(key), '":', key, ',"{_ALIAS}', md5(key), '":'))[0]
    ELSE token END"""
_DEPTH_DELTA_SQL = (
    "CASE WHEN token IN ('[', '{') THEN 1 WHEN token IN (']', '}') THEN -1 ELSE 0 END"
)
_MAX_DEPTH_SQL = f"""aggregate(
    tokens, named_struct('depth', 0, 'most', 0),
    (at, token) -> named_struct('depth', at.depth + {_DEPTH_DELTA_SQL}, 'most', greatest(at.most, at.depth))).most"""
_ESCAPE_AS_STRING_SQL = r"""replace(replace(replace(translate(part, '\t\r\n', '   '), '%', '%25'), '"', '%22'), r'\', '%5C')"""
# `open` is a stack of unfinished JSON fragments, innermost first. If a fragment fails to parse, the result is null.
_ENCODE_NESTED_SQL = f"""aggregate(
    tokens, named_struct('depth', 0, 'open', array('')),
    (at, token) -> named_struct('depth', at.depth + {_DEPTH_DELTA_SQL}, 'open', CASE
        WHEN token IN ('[', '{{') AND at.depth = {_MAX_NESTING_DEPTH} * size(at.open) THEN array_prepend(at.open, token)
        WHEN token IN (']', '}}') AND at.depth = {_MAX_NESTING_DEPTH} * (size(at.open) - 1) + 1 AND at.depth > 1 THEN concat(
            transform(array(at.open[0] || token), part -> if(
                try_parse_json(part) IS NULL, NULL, concat(at.open[1], '{{"{_FOLDED}":"', {_ESCAPE_AS_STRING_SQL}, '"}}'))),
            slice(at.open, 3, size(at.open)))
        ELSE array_prepend(slice(at.open, 2, size(at.open)), at.open[0] || token) END),
    at -> if(size(at.open) = 1, at.open[0], NULL))"""


def fit_to_parser_limits(json_col: str) -> Column:
    """Rewrite the JSON in `json_col` to fit within the parser's limits."""
    tokens = f"transform(regexp_extract_all({json_col}, r'{_TOKEN_PATTERN}', 0), token -> {_SHORTEN_TOKEN_SQL})"
    return expr(
        f"transform(array({tokens}), tokens -> if({_MAX_DEPTH_SQL} > {_MAX_NESTING_DEPTH}, {_ENCODE_NESTED_SQL}, array_join(tokens, '')))[0]"
    )


def members(value: Column) -> Column:
    """Return an object's members as (`key`, `value`) structs with long keys restored, or null for a non-object."""

    def restore_keys(member_map: Column) -> Column:
        def resolve_key(member: Column) -> Column:
            original_key = member_map[
                replace(member.key, lit(_ALIAS), lit(_SPELLING))
            ].cast("string")
            return when(member.key.startswith(_ALIAS), original_key).otherwise(
                member.key
            )

        data_members = F.filter(
            map_entries(member_map), lambda member: ~member.key.startswith(_SPELLING)
        )
        return transform(
            data_members, lambda member: member.withField("key", resolve_key(member))
        )

    return let(try_variant_get(value, "$", "MAP<STRING, VARIANT>"), restore_keys)


def decode_nested(value: Column) -> Column:
    """Decode a nested value that `fit_to_parser_limits` encoded as a string. Return other values unchanged."""
    encoded = replace(
        try_variant_get(value, f"$.{_FOLDED}", "STRING"), lit("+"), lit("%2B")
    )
    return coalesce(parse_json(url_decode(encoded)), value)
