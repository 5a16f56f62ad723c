"""Test invariants shared by all corpus reports, and compare reports to any SQL specs they have."""

import pytest

from highstreet.llm import queries
from highstreet.specs import spec_sql
from tests.llm.corpus import make_edge_case_documents, generate_text
from tests.support.comparing import diff_tables, run_sql

REPORTS = [
    queries.secret_findings,
    queries.near_duplicate_groups,
    queries.archived_pages,
    queries.stored_token_ids,
    queries.packed_sequences,
    queries.predicted_languages,
    queries.license_labels,
    queries.repeated_passage_removals,
    queries.benchmark_overlaps,
    queries.exact_duplicate_groups,
]
REPORTS_WITH_SPECS = [report for report in REPORTS if spec_sql(report)]


@pytest.mark.parametrize("report", REPORTS)
def test_report_is_empty_for_empty_input(spark, corpus, report):
    assert report(spark, corpus()).collect() == []


@pytest.mark.parametrize("report", REPORTS)
def test_report_preserves_all_null_row(spark, corpus, report):
    null_rows = [(None, None, None)]
    assert report(spark, corpus(null_rows, null_rows, null_rows)).count() == 1


@pytest.mark.parametrize("report", REPORTS_WITH_SPECS)
def test_report_matches_sql_spec_on_sample_data(spark, sample_dir, report):
    expected = run_sql(spec_sql(report), sample_dir)
    assert diff_tables(report(spark, sample_dir).toArrow(), expected) == []


@pytest.mark.parametrize("report", REPORTS_WITH_SPECS)
def test_report_matches_sql_spec_on_edge_cases(
    spark, corpus, without_broadcasts, report
):
    benchmark_texts = [
        generate_text(900, 70),
        generate_text(900, 12).upper(),
        generate_text(3, 30),
        "one",
        "Two!",
        "",
        None,
        "zzz",
    ]
    data_dir = corpus(
        make_edge_case_documents(),
        benchmark=[*enumerate(benchmark_texts, 8), (11, "one"), (None, "end")],
    )
    assert (
        diff_tables(
            report(spark, data_dir).toArrow(), run_sql(spec_sql(report), data_dir)
        )
        == []
    )
