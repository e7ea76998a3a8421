"""Compare every job that has a reference SQL statement against DuckDB on clean, dirty and empty tables."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_same_rows, run_sql
from tests.settings import LARGE_DATA_CONF, changed_settings
from txscore.cli import discover_jobs

JOBS = discover_jobs()
SQL_STATEMENTS = {
    name: statement
    for name, job in JOBS.items()
    if importlib.util.find_spec(f"{job.__module__}_sql")
    and (
        statement := getattr(
            importlib.import_module(f"{job.__module__}_sql"), name.upper(), None
        )
    )
}
# Floating-point rounding can make mathematically equal feature values tie in one engine but not the other.
TOLERANCES = {"feature_auc_screen": 2e-3}
# These jobs report on a fixed feature list even for empty input, whereas their SQL derives the list from the data.
EMPTY_INPUT_ROW_COUNTS = {"feature_auc_screen": 1179, "feature_correlations": 435}


def run_selected_jobs(request, spark, data_dir: str) -> dict:
    """Run the jobs for the selected tests that use the calling fixture, concurrently to keep all cores busy."""
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(lambda job: job(spark, data_dir).toArrow(), JOBS[name])
            for name in job_names
        }


@pytest.fixture(scope="module")
def results_on_small(request, spark, small):
    return run_selected_jobs(request, spark, small)


@pytest.fixture(scope="module")
def results_on_messy(request, spark, messy):
    with changed_settings(spark, LARGE_DATA_CONF):
        return run_selected_jobs(request, spark, messy)


@pytest.fixture(scope="module")
def results_on_empty(request, spark, empty):
    return run_selected_jobs(request, spark, empty)


def test_all_sql_statements_are_discovered():
    assert len(SQL_STATEMENTS) == 52


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_job_matches_sql_on_clean_tables(name, results_on_small, small):
    assert_same_rows(
        results_on_small[name].result(),
        run_sql(small, SQL_STATEMENTS[name]),
        TOLERANCES.get(name, 1e-9),
    )


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_job_matches_sql_on_dirty_tables_with_large_data_plans(
    name, results_on_messy, messy
):
    assert_same_rows(
        results_on_messy[name].result(),
        run_sql(messy, SQL_STATEMENTS[name]),
        TOLERANCES.get(name, 1e-9),
    )


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in SQL_STATEMENTS
        if name not in (*EMPTY_INPUT_ROW_COUNTS, "blend_score_files")
    ],
)
def test_job_matches_sql_on_empty_tables(name, results_on_empty, empty):
    assert_same_rows(
        results_on_empty[name].result(), run_sql(empty, SQL_STATEMENTS[name])
    )


@pytest.mark.parametrize("name", EMPTY_INPUT_ROW_COUNTS)
def test_feature_reports_return_zero_counts_on_empty_tables(name, results_on_empty):
    assert (
        results_on_empty[name].result()["applications"].to_pylist()
        == [0] * EMPTY_INPUT_ROW_COUNTS[name]
    )
