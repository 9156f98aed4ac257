"""Test secret scanning. All credentials and addresses in this file are fake."""

import hashlib
import random
import re

from airloom.llm import queries
from airloom.llm.secret_scan import scan_secrets
from tests.llm.support import collect_by_id, make_corpus

ACCESS_KEY_ID = "AKIA" + "EXAMPLE0" * 2
HIGH_ENTROPY_SECRET = "MadeUp/ForThisTest+0123456789/MadeUpValue"
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def find_reference_spans(text):
    spans = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(spans)]


def test_strong_findings_match_reference_regexes(spark, tmp_path):
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "apiKey",
        "ſecret",
        "secret:",
        "passwd=",
        "=",
        ": ",
        '"',
    ]
    fragments += [
        " ",
        "😀",
        "\n",
        "abc",
        "abcdef",
        "0123456789ab",
        "0123456789012345",
        "AKIA",
        "EXAMPLE0",
        "user=me ",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1_500)]
    texts += [
        None,
        "secret:token:abcdefg",
        "é" * 10**6 + ACCESS_KEY_ID,
        "a" * 10**6,
        f"token=abcdef {ACCESS_KEY_ID} " * 10_000,
    ]
    make_corpus(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))

    findings = queries.secret_findings(spark, str(tmp_path)).collect()
    assert len(findings) == len(texts)
    for row in findings:
        expected = find_reference_spans(texts[row.doc_id])
        assert [
            span
            for span in row.spans.split(",")
            if span.startswith(tuple(REFERENCE_RULES))
        ] == expected
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)
            for kind in REFERENCE_RULES
        )


def test_weak_findings_require_complementary_match(spark):
    cases = {
        f"{ACCESS_KEY_ID}\n{HIGH_ENTROPY_SECRET}": ["access+", "opaque+"],
        HIGH_ENTROPY_SECRET: [],
        ACCESS_KEY_ID: ["access"],
        "host=db.example user=anna pwd=x1": ["endpoint+", "user+", "pass+"],
        "host=db.example user=anna": [],
        f"user=anna {ACCESS_KEY_ID}": ["access"],
        f"pwd=x1 {HIGH_ENTROPY_SECRET}": [],
        "see https://api.example/v1 with token=abcdef": ["endpoint+", "assign+"],
        "login: anna, password: abc": ["user+", "pass+"],
        "login: anna, password: abcdef": ["user+", "assign+"],
        "user=anna\n\npwd=x1": [],
        "[one]\nuser=anna\n[two]\npwd=x1": [],
        f"https://code.example/commit/{'a1' * 20}": ["hex"],
        f"user=anna{' ' * 300}pwd=x1": ["user+", "pass+"],
        f"user=anna{' ' * 301}pwd=x1": ["user+", "pass+"],
    }
    spans = collect_by_id(scan_secrets(make_corpus(spark, list(cases))), "spans")
    assert {
        text: [span.kind + "+" * span.linked for span in spans[n]]
        for n, text in enumerate(cases)
    } == cases


def test_links_findings_at_any_distance_but_only_within_scope(spark):
    options = "retries=3\n" * 5_000
    cases = {
        f"[db]\nhost=db.example\nuser=anna\n{options}pwd=x1": [
            "endpoint+",
            "user+",
            "pass+",
        ],
        f"token=abcdef\n{options}user=anna": ["assign+", "user+"],
        f"[db]\nuser=anna\n{options}[mail]\npwd=x1": [],
        f"https://code.example/{'a1' * 20}\n{options}user=anna": ["hex+", "user+"],
    }
    spans = collect_by_id(scan_secrets(make_corpus(spark, list(cases))), "spans")
    assert [
        [span.kind + "+" * span.linked for span in spans[n]] for n in range(len(cases))
    ] == list(cases.values())


def test_scans_rows_with_duplicate_ids_independently(spark):
    texts = [
        (1, f"{ACCESS_KEY_ID} user=anna"),
        (1, f"{' ' * 40}pwd=x1"),
        (None, ACCESS_KEY_ID),
        (None, ACCESS_KEY_ID),
    ]
    findings = [
        [tuple(span) for span in row.spans]
        for row in scan_secrets(make_corpus(spark, texts)).collect()
    ]
    assert sorted(findings) == [[], *[[(0, 20, "access", False)]] * 3]
