"""Tests that every job with a reference SQL query returns the same result as that query."""

import re

import pytest

from stayledger.registry import discover_jobs, load_reference_sql
from tests.support import (
    NON_UTC_CLUSTER_SETTINGS,
    assert_matches_sql,
    run_concurrently,
    get_physical_plan,
)

JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if load_reference_sql(job)
}

FORBIDDEN_PLAN_PATTERN = "CartesianProduct|NestedLoopJoin|EvalPython"


@pytest.fixture(scope="module", params=["supplied", "awkward"])
def comparisons(spark, request):
    session = spark.newSession()
    if request.param == "supplied":
        folder = request.getfixturevalue("data_dir") / "sf0.01"
    else:
        folder = request.getfixturevalue("awkward")
        for key, value in NON_UTC_CLUSTER_SETTINGS.items():
            session.conf.set(key, value)

    def check_job(name):
        result_df = JOBS_WITH_SQL[name](session, folder)
        assert not re.search(FORBIDDEN_PLAN_PATTERN, get_physical_plan(result_df))
        assert_matches_sql(result_df, folder, load_reference_sql(JOBS_WITH_SQL[name]))

    return run_concurrently(check_job, JOBS_WITH_SQL)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql_with_scalable_plan(comparisons, name):
    comparisons[name].result()


def test_predicate_pushdown_and_column_pruning(spark, data_dir, capsys):
    JOBS_WITH_SQL["checkout_folios"](spark, data_dir / "sf0.001").explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(kind,checkout)" in plan
    assert (
        "ReadSchema: struct<payment_id:bigint,folio_id:bigint,amount:decimal(18,2)>"
        in plan
    )
    assert "notes" not in plan
