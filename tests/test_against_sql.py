"""Check that every job with a reference SQL statement returns the same rows as DuckDB.

The sample tables exercise the plans for small intermediate results; the edge-case tables exercise those for large ones.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from caderneta.catalog import discover_jobs
from caderneta.plain_sql import build_standalone_sql, list_sql_statements
from tests.support import assert_same_rows, force_plan_size, run_sql

JOBS = {
    name: job for name, job in discover_jobs().items() if name in list_sql_statements()
}


@pytest.fixture(
    scope="module",
    params=[("sample_dir", "small"), ("awkward_dir", "large")],
    ids="-".join,
)
def runs(spark, request):
    """Yield the data directory and a future for each selected job. Jobs run concurrently to save time."""
    fixture_name, plan_size = request.param
    data_dir = request.getfixturevalue(fixture_name)
    cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    with force_plan_size(plan_size), ThreadPoolExecutor(4) as pool:
        selected_jobs = [
            case["name"] for case in cases if case["runs"] == request.param
        ]
        yield data_dir, {
            name: pool.submit(lambda job: job(spark, data_dir).toArrow(), JOBS[name])
            for name in selected_jobs
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(runs, name):
    data_dir, futures = runs
    expected = run_sql(build_standalone_sql(name), data_dir)
    assert expected.num_rows > 0
    assert_same_rows(futures[name].result(), expected)


def test_comparison_detects_single_changed_value(sample_dir):
    statement = build_standalone_sql("recovery_by_segment")
    perturbed_statement = f"SELECT * REPLACE (if(dimension = 'all', lgd + 1e-6, lgd) AS lgd) FROM ({statement})"
    with pytest.raises(AssertionError):
        assert_same_rows(
            run_sql(perturbed_statement, sample_dir), run_sql(statement, sample_dir)
        )
