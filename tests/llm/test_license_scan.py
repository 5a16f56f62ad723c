import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from highstreet.llm import queries
from highstreet.llm.license_scan import default_rules, parse_rules, scan_licenses
from tests.llm import brute_force
from tests.llm.corpus import (
    make_documents_df,
    sort_nulls_first,
    make_edge_case_documents,
)
from tests.support.comparing import rows

LICENSE_STATEMENTS = {
    "Released under the MIT License.": ["mit"],
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "See the GNU General Public License, version 3.": ["gpl-3.0"],
    "See the GNU Lesser General Public Licence.": ["lgpl"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0"],
    "https://creativecommons.org/licenses/by-nc-nd/3.0/": ["cc-by-nc-nd"],
    "Dual: AGPLv3 or the ISC license": ["agpl-3.0", "isc"],
    "Copyright (c) 2020. Tous droits réservés.": ["all-rights-reserved", "copyright"],
    "Please submit license forms and acc by noon.": [],
}


def test_base_phrase_scan_matches_brute_force(spark, corpus):
    texts = [
        *LICENSE_STATEMENTS,
        "CC-BY cc\nby ÉMIT license mit_LICENSE",
        "é apache license " * 20_000,
    ]
    documents = [*make_edge_case_documents(), *enumerate(texts, 500)]
    actual = queries.license_labels(spark, corpus(documents)).collect()

    assert sort_nulls_first(row[:6] for row in actual) == sort_nulls_first(
        (doc_id, *brute_force.scan_license_phrases(text))
        for doc_id, text, *_ in documents
    )
    for row in actual:
        assert {*row.base_labels.split(",")} - {""} <= {*row.labels.split(",")}
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_most_specific_rule_determines_license(spark):
    result_df = scan_licenses(make_documents_df(spark, enumerate(LICENSE_STATEMENTS)))
    assert dict(rows(result_df, "text", "licenses")) == LICENSE_STATEMENTS


def test_overlaps_are_resolved_by_priority_containment_and_rule_order(spark):
    rules = parse_rules("""
        [strong 90]
        top: <b c>
        [weak 20]
        overlapped: <a b>
        outer: <d e f>
        twin: <d e> f
        inner: <e>
        crossing: <f> ~ i
        """)
    [result] = scan_licenses(
        make_documents_df(spark, [(1, "A b c d e f g h i")]), rules
    ).collect()
    assert (result.licenses, result.score) == (["crossing", "outer", "top"], 0.9)
    suppressed = [(d.label, d.start, d.end) for d in result.detections if d.suppressed]
    assert suppressed == [("overlapped", 0, 2), ("twin", 3, 6), ("inner", 4, 5)]


@pytest.mark.parametrize("tier", sorted({rule.tier for rule in default_rules()}))
def test_every_match_contains_rule_keyword(tier):
    for rule in (rule for rule in default_rules() if rule.tier == tier):

        @settings(max_examples=8)
        @given(st.just(rule), st.from_regex(re.compile(rule.pattern), fullmatch=True))
        def assert_contains_keyword(rule, match):
            assert rule.keyword in match

        assert_contains_keyword()


def test_rejects_malformed_rule():
    with pytest.raises(ValueError):
        parse_rules("[name 10]\nlabel: no keyword")
