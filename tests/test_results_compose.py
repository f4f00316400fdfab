"""Check that each job returns a DataFrame that can be counted and projected in any session."""

import pytest

from stayledger.registry import discover_jobs
from stayledger.session import DEFAULT_SPARK_CONF
from tests.support import run_concurrently, get_physical_plan

JOBS = discover_jobs()


@pytest.fixture(scope="module")
def counts(spark, data_dir):
    default_session = spark.newSession()
    for conf_key in DEFAULT_SPARK_CONF:
        if default_session.conf.isModifiable(conf_key):
            default_session.conf.unset(conf_key)

    def project_and_count(name):
        result = JOBS[name](default_session, data_dir / "sf0.001")
        for column in result.columns:
            get_physical_plan(result.select(column))
        return result.count()

    return run_concurrently(project_and_count, JOBS)


@pytest.mark.parametrize("name", JOBS)
def test_result_supports_count_and_single_column_projection(counts, name):
    counts[name].result()
