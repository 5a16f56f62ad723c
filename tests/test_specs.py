"""Tests that reports match their SQL specs on edge-case and empty tables."""

import re

import pytest

from highstreet import catalog
from highstreet.specs import spec_sql
from tests.support.comparing import (
    assert_meets_spec,
    diff_tables,
    get_physical_plan,
    run_sql,
)

REPORTS = catalog.reports()
REPORTS_WITH_SPECS = [name for name, report in REPORTS.items() if spec_sql(report)]
UNPARTITIONED_WINDOW_PATTERN = (
    r"windowspecdefinition\((specifiedwindowframe|[^,]+ (ASC|DESC))"
)


@pytest.mark.parametrize("name", REPORTS_WITH_SPECS)
def test_report_matches_sql_spec_and_has_distributed_plan(spark, awkward_dir, name):
    result_df = REPORTS[name](spark, awkward_dir)
    plan = get_physical_plan(result_df)
    expected = run_sql(spec_sql(REPORTS[name]), awkward_dir)

    assert expected.num_rows
    assert diff_tables(result_df.toArrow(), expected) == []
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
    assert not re.search(UNPARTITIONED_WINDOW_PATTERN, plan)


@pytest.mark.parametrize("name", REPORTS)
def test_report_accepts_empty_tables(spark, tables, name):
    if name in REPORTS_WITH_SPECS:
        assert_meets_spec(REPORTS[name], spark, tables())
    else:
        assert REPORTS[name](spark, tables()).collect() == []
