"""Compare jobs with their DuckDB reference queries on typical, edge-case and empty tables.

Only jobs with a reference query for their full result are covered.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cartilha.jobs import discover_jobs
from tests.support import assert_same_table, stated, get_sql_statements

JOBS = {
    name: job for name, job in discover_jobs().items() if name in get_sql_statements()
}


@pytest.fixture(scope="module")
def results(request, spark, any_data):
    """Return a future of the (Spark, DuckDB) results for each selected job.

    Jobs run concurrently because they spend most of their time waiting when tables are small.
    """
    selected_jobs = {
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module
    }

    def run_job_and_reference(name):
        return JOBS[name](spark, any_data).toArrow(), stated(any_data, name)

    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_job_and_reference, name)
            for name in sorted(selected_jobs)
        }


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_duckdb_reference(results, name):
    assert_same_table(*results[name].result())
