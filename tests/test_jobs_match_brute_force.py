"""Compare every batch job with its brute-force and SQL implementations, using the edge-case and supplied tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from reportloom.plans import sql
from tests.compare import assert_rows, query_duckdb
from tests.jobs import REFERENCE_IMPLEMENTATIONS, JOBS


@pytest.fixture(scope="module")
def checks(request, spark, odd, supplied):
    """Submit the selected comparisons to a thread pool up front, since jobs this small leave most cores idle."""

    def assert_matches_reference(name, source):
        tables = {"odd": odd, "supplied": supplied}[source]
        expected = list(REFERENCE_IMPLEMENTATIONS[name](tables))
        assert expected, f"the {source} tables give {name} nothing to do"
        # DuckDB parses JSON numbers as doubles, so it cannot validate the high-precision edge-case values.
        compare_sql = source == "supplied" and name in sql.list_sql_jobs()
        sql_results = (
            [query_duckdb(sql.load_job_sql(name), tables.folder)] if compare_sql else []
        )
        assert_rows(JOBS[name](spark, tables.folder), expected, *sql_results)

    selected_tests = [
        item for item in request.session.items if "checks" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        item.nodeid: pool.submit(assert_matches_reference, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("source", ["odd", "supplied"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_brute_force(request, checks, name, source):
    checks[request.node.nodeid].result()
