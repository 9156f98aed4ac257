import random
import re
import textwrap
from collections import Counter
from itertools import accumulate, combinations, pairwise

import pytest

from airloom.llm.license_scan import MAX_TEMPLATE_CHARACTERS, scan_licenses
from airloom.llm.license_templates import LICENSE_TEXTS, Template
from tests.llm.support import collect_by_id, make_corpus, random_words


def dice(a, b):
    bigrams_a, bigrams_b = (Counter(pairwise(text.split())) for text in (a, b))
    return (
        2
        * (bigrams_a & bigrams_b).total()
        / max(bigrams_a.total() + bigrams_b.total(), 1)
    )


@pytest.mark.parametrize("min_dice", [0.5, 0.8])
def test_size_pruning_preserves_all_matches(spark, min_dice):
    rng = random.Random(0)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(20))) for _ in range(420)]
    templates, texts = [
        Template(f"L{n:02}", text) for n, text in enumerate(texts[:20])
    ], texts[20:]
    licenses = collect_by_id(
        scan_licenses(make_corpus(spark, texts), templates, min_dice), "licenses"
    )
    for doc_id, text in enumerate(texts):
        best_match = max(
            ((name, dice(text, template_text)) for name, template_text in templates),
            key=lambda match: match[1],
        )
        assert licenses[doc_id] == [best_match] * (best_match[1] >= min_dice)
    assert sum(map(bool, licenses.values())) > 10


def test_detects_notices_embedded_in_documents(spark):
    filler = " ".join(random_words(0, 500))
    header = textwrap.indent(
        textwrap.fill(" ".join(LICENSE_TEXTS["GPL-2.0"][0].split())), " * "
    )
    cases = {
        "Copyright (c) 2020 Somebody\n\n" + "\n\n".join(LICENSE_TEXTS["MIT"]): ["MIT"],
        "\n\n".join(LICENSE_TEXTS["BSD-3-Clause"]).replace(
            "the copyright holder", "Example Ltd"
        ): ["BSD-3-Clause"],
        f"/* {filler}\n *\n{header}\n */\n{filler}": ["GPL-2.0"],
        f"{filler}. RELEASED under the  MIT licence! {filler}": ["MIT"],
        f"{filler * 300}\nLicensed under CC BY-NC 4.0.\nAll rights reserved.": [
            "All-Rights-Reserved",
            "CC-BY-NC-4.0",
        ],
        "Licensed under CC BY 4.0": ["CC-BY-4.0"],
        "# SPDX-License-Identifier: Apache-2.0": ["Apache-2.0"],
        "The trout was released under the terms of a fishing license.": [],
        "license": [],
        "": [],
        None: [],
    }
    licenses = collect_by_id(scan_licenses(make_corpus(spark, list(cases))), "licenses")
    assert [
        [match.license for match in licenses[n]] for n in range(len(cases))
    ] == list(cases.values())


def test_detects_multi_paragraph_header_in_long_document(spark):
    def build_header(name):
        clauses = [
            clause
            for paragraph in LICENSE_TEXTS[name]
            for clause in re.split(r"\s(?=\d\. )", paragraph)
        ]
        return textwrap.indent(
            "\n\n".join(map(textwrap.fill, clauses)), "# ", lambda line: True
        )

    filler = textwrap.fill(" ".join(random_words(0, 2_000)))
    bsd2_header = build_header("BSD-2-Clause")
    bsd3_header = build_header("BSD-3-Clause")
    cases = {
        f"{bsd2_header}\n\n{filler}": ["BSD-2-Clause"],
        f"{filler}\n{bsd3_header}\n{filler}": ["BSD-3-Clause"],
        f"{filler}\n{bsd3_header}\n{bsd2_header}": ["BSD-2-Clause", "BSD-3-Clause"],
        f"# All rights\n# reserved.\n{bsd3_header}\n{filler}": [
            "All-Rights-Reserved",
            "BSD-3-Clause",
        ],
    }
    licenses = collect_by_id(scan_licenses(make_corpus(spark, list(cases))), "licenses")
    assert [licenses[n] for n in range(len(cases))] == [
        [(name, 1.0) for name in names] for names in cases.values()
    ]


@pytest.mark.parametrize("min_dice", [0.6, 0.85])
def test_finds_best_matching_span_of_lines_and_sentences(spark, min_dice):
    rng = random.Random(0)
    template_words = random_words(1, 20) * 2
    texts, expected = [], []
    for seed in range(2, 200):
        edited_words = [
            word if rng.random() > seed % 4 / 12 else "other" for word in template_words
        ]
        words = (
            random_words(seed, rng.randrange(30))
            + edited_words
            + random_words(seed, rng.randrange(9))
            + template_words[:5]
        )
        boundaries = sorted(
            {
                0,
                *(
                    min(offset, len(words))
                    for offset in accumulate(rng.choices(range(1, 9), k=len(words)))
                ),
            }
        )
        texts.append(
            "".join(
                " ".join(words[a:b]) + rng.choice(["\n", ". ", "\n\n"])
                for a, b in pairwise(boundaries)
            )
        )
        best_score = max(
            dice(" ".join(words[a:b]), " ".join(template_words))
            for a, b in combinations(boundaries, 2)
        )
        expected.append([("L", best_score)] * (best_score >= min_dice))
    licenses = collect_by_id(
        scan_licenses(
            make_corpus(spark, texts),
            [Template("L", " ".join(template_words))],
            min_dice,
        ),
        "licenses",
    )
    assert licenses == dict(enumerate(expected)) and any(expected) and not all(expected)


@pytest.mark.parametrize(
    "templates", [[], [Template("none", None), Template("short", "word")]]
)
def test_templates_without_bigrams_match_nothing(spark, templates):
    assert collect_by_id(
        scan_licenses(make_corpus(spark, ["word", "two words"]), templates), "licenses"
    ) == {0: [], 1: []}


def test_rejects_templates_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="characters"):
        scan_licenses(
            make_corpus(spark, []), [Template("huge", "x" * MAX_TEMPLATE_CHARACTERS)]
        )
