"""Every job with a SQL equivalent returns exactly the same results as its DuckDB query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lastleg.plans import get_all_jobs
from lastleg.plans.sql import get_equivalent_sql, has_equivalent_sql
from tests.comparison import assert_matches_sql

JOBS = get_all_jobs()

# The edge-case dataset also runs in a session time zone with a large, fractional-hour UTC offset.
SESSION_TIME_ZONES = {"sf0.01": "UTC", "awkward": "America/St_Johns", "empty": "UTC"}


@pytest.fixture(scope="module")
def outcomes(request, spark, datasets):
    """Futures for the selected test cases, run concurrently because small jobs leave most cores idle."""

    def check_job(job: str, dataset: str) -> None:
        session = spark.newSession()
        session.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONES[dataset])
        result_df = JOBS[job](session, datasets[dataset])
        if has_equivalent_sql(job):
            assert_matches_sql(result_df, get_equivalent_sql(job), datasets[dataset])
        else:
            result_df.toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["job"], case["dataset"]): pool.submit(check_job, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", SESSION_TIME_ZONES)
@pytest.mark.parametrize("job", [job for job in JOBS if has_equivalent_sql(job)])
def test_job_matches_equivalent_sql(outcomes, job, dataset):
    outcomes[job, dataset].result()


@pytest.mark.parametrize("dataset", ["awkward", "empty"])
@pytest.mark.parametrize("job", [job for job in JOBS if not has_equivalent_sql(job)])
def test_job_without_sql_runs_on_edge_case_data(outcomes, job, dataset):
    outcomes[job, dataset].result()
