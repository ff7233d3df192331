import random
import re
import textwrap
from collections import Counter
from itertools import pairwise, permutations

import pytest

from tailrace.llm import queries
from tailrace.llm.license_scan import find_licenses
from tailrace.llm.license_templates import TEMPLATES, LicenseTemplate
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_text,
)
from tests.support import to_multiset, listed, get_query_plan

NOTICES = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "All-Rights-Reserved",
}
LONGEST_TEMPLATES = {
    name: text
    for name, text in sorted(TEMPLATES, key=lambda template: len(template.text))
}


def dice(left_text, right_text):
    left_bigrams, right_bigrams = (
        set(pairwise(re.findall(r"[^\W_]+", text.lower())))
        for text in (left_text, right_text)
    )
    return (
        2 * len(left_bigrams & right_bigrams) / (len(left_bigrams) + len(right_bigrams))
    )


def test_detects_every_template_embedded_in_a_comment(spark):
    rng = random.Random(6)

    def embed_as_comment(text):
        comment = textwrap.indent(
            textwrap.fill(text.upper(), 40, break_long_words=False), " * "
        )
        return f"{random_text(rng, 300)}\n{comment}\n{random_text(rng, 300)}"

    matches = dict(
        listed(
            find_licenses(
                documents(
                    spark, [embed_as_comment(template.text) for template in TEMPLATES]
                )
            )
        )
    )
    assert [matches[doc_id][0] for doc_id in range(len(TEMPLATES))] == [
        (template.license, 1) for template in TEMPLATES
    ]


def test_detects_all_concatenated_licenses(spark):
    names = ("MIT", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "ISC")
    orderings = [*permutations(names, 2), *permutations(names, 3)]
    texts = [
        "\n\n".join(LONGEST_TEMPLATES[name] for name in ordering)
        for ordering in orderings
    ]
    matches = dict(listed(find_licenses(documents(spark, texts))))
    assert matches == {
        doc_id: tuple((name, 1) for name in sorted(ordering))
        for doc_id, ordering in enumerate(orderings)
    }


def test_detects_license_with_long_insertion_between_others_at_any_offset(spark):
    # The copyright holders and the leading words are synthetic.
    rng = random.Random(8)
    modified_mit = LONGEST_TEMPLATES["MIT"].replace(
        "AUTHORS OR COPYRIGHT HOLDERS", random_text(rng, 15)
    )
    texts = [
        f"{random_text(rng, offset)} {LONGEST_TEMPLATES['BSD-3-Clause']} {modified_mit} {LONGEST_TEMPLATES['ISC']}"
        for offset in range(0, 220, 10)
    ]
    matches_df = find_licenses(documents(spark, texts))
    assert listed(matches_df, "licenses.license") == [
        (("BSD-3-Clause", "ISC", "MIT"),)
    ] * len(texts)


def test_detects_undelimited_template_without_matching_similar_licenses(spark):
    texts = [
        re.sub(
            r"\W+",
            " ",
            f"{LONGEST_TEMPLATES['MIT']} {template.text} {LONGEST_TEMPLATES['MIT']}",
        )
        for template in TEMPLATES
    ]
    matches = dict(listed(find_licenses(documents(spark, texts))))
    assert [dict(matches[doc_id]) for doc_id in range(len(texts))] == [
        {"MIT": 1, template.license: 1} for template in TEMPLATES
    ]


def test_distinguishes_gnu_license_headers(spark):
    header = (
        "# Widget is free software; you can redistribute it and/or modify it under the terms of the\n"
        "# GNU {} Public License as published by the Free Software Foundation; either\n"
        "# version {} of the License, or (at your option) any later version.\n\nimport widget"
    )
    variants = {
        "AGPL-3.0": ("Affero General", "3"),
        "GPL-2.0": ("General", "2"),
        "GPL-3.0": ("General", "3"),
        "LGPL-2.0": ("Library General", "2"),
        "LGPL-2.1": ("Lesser General", "2.1"),
        "LGPL-3.0": ("Lesser General", "3"),
    }
    matches_df = find_licenses(
        documents(spark, [header.format(*variant) for variant in variants.values()])
    )
    assert dict(listed(matches_df, "doc_id", "licenses.license")) == {
        doc_id: (name,) for doc_id, name in enumerate(variants)
    }


def test_pruning_preserves_brute_force_matches(spark):
    rng = random.Random(7)
    templates = [
        LicenseTemplate(f"L{size}", random_text(rng, size))
        for size in (3, 8, 10, 12, 40, 45, 200)
    ]
    texts = [
        apply_random_edits(rng, template.text, num_edits)
        for template in templates
        for num_edits in range(8)
        for _ in range(3)
    ]
    matches = dict(
        listed(find_licenses(documents(spark, texts), templates, threshold=0.7))
    )
    for doc_id, text in enumerate(texts):
        best_score, best_license = max(
            (dice(text, template.text), template.license) for template in templates
        )
        assert (
            best_score < 0.7 or dict(matches[doc_id])[best_license] >= best_score - 1e-9
        )


def test_dice_scores_ties_multiple_licenses_and_edge_cases(spark):
    templates = [
        LicenseTemplate("B", "a b c d e f"),
        LicenseTemplate("A", "a b c d e g"),
        LicenseTemplate("C", "one licence two"),
    ]
    rows = [(1, "A, b; c d e")] * 2 + [
        (None, "a b c d e f.\nOne license two"),
        (2, "a b c"),
    ]
    rows += [(3, text) for text in (*EDGE_CASE_TEXTS, "a b x. " * 20_000)]
    docs_df = documents(spark, rows)
    expected = [(1, (("A", 0.88888888889),))] * 2 + [
        (None, (("B", 1), ("C", 1))),
        (2, ()),
    ]
    expected += [(3, ())] * (len(rows) - 4)
    assert to_multiset(find_licenses(docs_df, templates)) == Counter(expected)
    assert find_licenses(docs_df.limit(0)).isEmpty()
    with pytest.raises(ValueError, match="two words"):
        find_licenses(docs_df, [LicenseTemplate("short", "word")])


def test_query_detects_known_notices_and_ignores_unrelated_documents(
    spark, corpus_dir, corpus
):
    report_df = queries.license_scan(spark, str(corpus_dir))
    assert not re.search("Python|Arrow|Exchange", get_query_plan(report_df))
    matches = dict(listed(report_df, "doc_id", "licenses"))
    for doc_id, text in corpus.items():
        assert {name for notice, name in NOTICES.items() if notice in text} <= set(
            matches[doc_id].split(",")
        )
        assert not matches[doc_id] or re.search(
            "licensed|released|reserved", text, re.IGNORECASE
        )
