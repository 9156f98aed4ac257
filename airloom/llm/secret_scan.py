"""Detect secrets and related credential parts in text, using only built-in Spark functions.

A credential consists of a secret and an access identifier or endpoint. Strong-rule matches are always reported. A
username, address or short password is inconclusive on its own, so it is reported only if its scope contains a
complementary part. The scan emits only offsets: secret values are never shuffled or stored.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    when,
    zip_with,
)

from airloom.functions.binding import let
from airloom.llm.corpus import document_key, text_or_empty

SPANS_SCHEMA = "array<struct<start long, end long, kind string, linked boolean>>"


class DetectionRule(NamedTuple):
    """A rule that finds leftmost, non-overlapping matches of `pattern` and keeps those that also match `check`."""

    name: str
    role: str
    pattern: str
    check: str = ""


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_CHAR_PATTERN = "[A-Za-z0-9+/_.=-]"
STRONG_RULES = (
    DetectionRule(
        "assign",
        "secret",
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}+",
        rf"^\w+{_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}{{6}}",
    ),
    DetectionRule("access", "identifier", "AKIA[A-Z0-9]{16,}"),
    DetectionRule("hex", "secret", "[0-9a-f]{24,}"),
)
WEAK_RULES = (
    DetectionRule(
        "pass",
        "secret",
        rf"""(?i)p(?<![a-z]p)(?:ass(?:word|wd|phrase)?|wd){_ASSIGNMENT_PATTERN}[^\s"';,]+""",
        rf"(?i)^(?!passw(?:or)?d{_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}{{6}})",
    ),
    DetectionRule(
        "opaque",
        "secret",
        "(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{32,}={0,2}",
        "^(?=.*?[a-z])(?=.*?[A-Z])(?=.*?[0-9])",
    ),
    DetectionRule(
        "user",
        "identifier",
        rf"(?i)(?<![a-z])(?:user(?:_?name|_?id)?|login|client_?id|account){_ASSIGNMENT_PATTERN}[\w.@+-]+",
    ),
    DetectionRule(
        "endpoint",
        "endpoint",
        rf"""(?i)(?<![a-z])(?:[a-z][a-z0-9+]{{1,15}}://|(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN})[^\s"'<>;,?]+""",
    ),
)
# A scope ends at a blank line, or at a section header or document separator in a config file.
SCOPE_END_RULE = DetectionRule(
    "scope", "scope", r"\n(?=[\x20\t\r]*\n|\[[^\n\]]*\]\r?\n|---)"
)
RULES = (*STRONG_RULES, *WEAK_RULES, SCOPE_END_RULE)


def _find_matches(kind: DetectionRule) -> Column:
    """Return the `length` of each match in `text` and the `gap` before it. Their running sum gives the offsets."""

    def to_match_structs(matches: Column) -> Column:
        gaps = F.slice(split("text", kind.pattern), 1, size(matches))
        return when(size(matches) > 0, zip_with(matches, gaps, build_struct)).otherwise(
            array()
        )

    def build_struct(match: Column, gap: Column) -> Column:
        lengths = [length(gap).alias("gap"), length(match).alias("length")]
        return struct(
            lit(RULES.index(kind)).alias("kind"),
            *lengths,
            match.rlike(kind.check).alias("passes"),
        )

    return let(regexp_extract_all("text", lit(kind.pattern), 0), to_match_structs)


def _rule_attribute(field: str) -> Column:
    return array(*(lit(getattr(rule, field)) for rule in RULES))[col("kind")]


def _find_candidates(documents: DataFrame) -> DataFrame:
    """Return the document `key`, `kind`, `start`, `end` and `scope` of every candidate match."""
    primary_rules = [
        rule for rule in RULES if rule in STRONG_RULES or rule.role == "secret"
    ]

    def add_secondary_matches(primary_matches: Column) -> Column:
        secondary_matches = (
            _find_matches(rule) for rule in RULES if rule not in primary_rules
        )
        return when(
            size(primary_matches) > 0, concat(primary_matches, *secondary_matches)
        )

    texts = documents.select(document_key().alias("key"), text_or_empty().alias("text"))
    exploded = posexplode(
        let(concat(*map(_find_matches, primary_rules)), add_secondary_matches)
    ).alias("number", "match")
    matches = (
        texts.select("key", exploded)
        .distinct()
        .repartition("key")
        .select("key", "number", "match.*")
    )
    end = F.sum(col("gap") + col("length")).over(
        Window.partitionBy("key", "kind").orderBy("number")
    )
    spans = (
        matches.withColumn("end", end)
        .withColumn("start", col("end") - col("length"))
        .filter("passes")
    )
    is_scope_end = _rule_attribute("role") == SCOPE_END_RULE.role
    scoped = spans.withColumn(
        "scope", count_if(is_scope_end).over(Window.partitionBy("key").orderBy("start"))
    )
    return scoped.filter(~is_scope_end).select("key", "kind", "start", "end", "scope")


def _has_complement_in_scope() -> Column:
    """Check whether a match's scope contains a non-overlapping complementary match, at any distance.

    Checking the earliest end and latest start in the scope is sufficient, which avoids pairwise comparisons.
    """
    scope_window = Window.partitionBy("key", "scope")
    is_secret = _rule_attribute("role") == "secret"

    def has_disjoint_match(condition: Column) -> Column:
        first_end = F.min(when(condition, col("end"))).over(scope_window)
        last_start = F.max(when(condition, col("start"))).over(scope_window)
        return coalesce(
            (first_end <= col("start")) | (last_start >= col("end")), lit(False)
        )

    return when(is_secret, has_disjoint_match(~is_secret)).otherwise(
        has_disjoint_match(is_secret)
    )


def scan_secrets(documents: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and `spans` (start, end, kind, linked), sorted by start and then by RULES order.

    Offsets are zero-based code points, end exclusive; spans from different rules may overlap. A secret and an
    identifier or endpoint are `linked` if they share a scope and do not overlap, at any distance. Weak-rule matches
    are reported only when linked. A text with no findings, including an empty text, gets an empty array.
    """
    candidates = _find_candidates(documents).withColumn(
        "linked", _has_complement_in_scope()
    )
    findings = candidates.filter((col("kind") < len(STRONG_RULES)) | col("linked"))
    span = struct("start", "end", _rule_attribute("name").alias("kind"), "linked")
    sorted_spans = sort_array(
        collect_list(struct("start", "kind", span.alias("span")))
    )["span"]
    keyed = documents.select("doc_id", document_key().alias("key"))
    keyed = keyed.join(
        findings.groupBy("key").agg(sorted_spans.alias("spans")), "key", "left"
    )
    return keyed.select(
        "doc_id", coalesce("spans", array().cast(SPANS_SCHEMA)).alias("spans")
    )
