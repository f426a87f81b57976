"""Tests that each query with a SQL definition returns the same result as that definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from macrotide.catalog import QUERIES
from macrotide.definitions import list_definitions
from macrotide.models.dimensions import dim_dates
from tests.comparison import assert_same_rows, run_sql_definition

SQL_DEFINED_QUERIES = [name for name in QUERIES if name in list_definitions()]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected cases, run concurrently since each leaves most cores idle."""

    def run_query(name: str, folder: str):
        return QUERIES[name](spark, folder).drop("updated_at").toArrow()

    selected_tests = request.session.items
    cases = [
        item.callspec.params
        for item in selected_tests
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_DEFINED_QUERIES)
@pytest.mark.parametrize("tables", ["sample_folder", "awkward_folder", "empty_folder"])
def test_query_matches_sql_definition(request, results, tables, name):
    expected = run_sql_definition(request.getfixturevalue(tables), name)
    assert_same_rows(results[name, tables].result(), expected)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in SQL_DEFINED_QUERIES]
)
def test_query_without_sql_definition_accepts_empty_tables(spark, empty_folder, name):
    expected_row_counts = {
        "approx_raw_profile": 18,
        "daily_refresh": 2,
        "daily_refresh_restart": 6,
    }
    assert QUERIES[name](
        spark, empty_folder
    ).toArrow().num_rows == expected_row_counts.get(name, 0)


def test_calendar_matches_sql_definition(spark, empty_folder):
    assert_same_rows(dim_dates(spark), run_sql_definition(empty_folder, "dim_dates"))
