import pytest

from shoplens.operators import cohorts
from shoplens.plans import dashboard
from tests.oracle import check, duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize(
    "job,sql",
    [
        (dashboard.cohort_retention_job, cohorts.COHORT_RETENTION_SQL),
    ],
)
def test_report_matches_sql(spark, sf001, con, job, sql):
    check(job(spark, sf001), con, sql)
