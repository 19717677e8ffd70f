"""Test every job against its reference SQL or property checks.

All jobs run on the supplied, edge-case ("awkward") and empty exports. Jobs that can read a
warehouse also run on the edge-case tables persisted by the load jobs ("saved").
"""

import inspect
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from spokehouse.concurrency import map_concurrently
from spokehouse.crosscheck import load_statements
from spokehouse.operators import ordered
from spokehouse.plans.publish import publish_orders, publish_product
from spokehouse.plans.raw import land_auxiliary_tables
from spokehouse.plans.refresh import run_refresh
from spokehouse.registry import all_jobs
from spokehouse.sources.exports import read_datasets
from spokehouse.sources.warehouse import Warehouse
from tests.properties import CHECKS
from tests.support import assert_same_table, physical_plan, query

JOBS = all_jobs()
STATEMENTS = load_statements()


def build_test_cases(jobs) -> list[tuple[str, str]]:
    warehouse_jobs = [
        job for job in jobs if "source" in inspect.signature(JOBS[job]).parameters
    ]
    export_cases = [
        (job, tables) for tables in ("supplied", "awkward", "empty") for job in jobs
    ]
    return export_cases + [(job, "saved") for job in warehouse_jobs]


@pytest.fixture(scope="module")
def exports(folders):
    """Map each test input to its export folder."""
    return folders | {"saved": folders["awkward"]}


@pytest.fixture(scope="module")
def sources(spark, exports):
    """Map each test input to the source passed to jobs: an export folder or a warehouse."""
    folder = exports["saved"]
    warehouse = Warehouse.scratch(spark)
    assert run_refresh(folder, warehouse, read=read_datasets).status == "broken_keys"
    land_auxiliary_tables(folder, warehouse)
    for publish_unchecked in (publish_product, publish_orders):
        publish_unchecked(spark, folder, warehouse)
    return exports | {"saved": warehouse.reopened()}


@pytest.fixture(scope="module")
def results(request, spark, sources):
    """Yield futures for the selected jobs, run concurrently since planning dominates runtime."""

    def run_job(job, tables):
        result_df = JOBS[job](spark, sources[tables])
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython", physical_plan(result_df)
        )
        return result_df.toArrow()

    selected_cases = [
        (item.callspec.params["job"], item.callspec.params["tables"])
        for item in request.session.items
        if item.module is request.module and "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(run_job, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("job", "tables"), build_test_cases(STATEMENTS))
def test_job_matches_reference_sql(results, exports, job, tables):
    assert_same_table(
        results[job, tables].result(), query(exports[tables], STATEMENTS[job])
    )


@pytest.mark.parametrize(("job", "tables"), build_test_cases(CHECKS))
def test_job_passes_property_checks(results, exports, job, tables):
    CHECKS[job](results[job, tables].result(), exports[tables])


def test_rankings_and_running_sums_are_correct_across_slices(
    spark, folders, many_slices, monkeypatch
):
    def check_job(job):
        result = JOBS[job](spark, folders["awkward"]).toArrow()
        if job in CHECKS:
            CHECKS[job](result, folders["awkward"])
        else:
            assert_same_table(result, query(folders["awkward"], STATEMENTS[job]))

    monkeypatch.setattr(ordered, "TASK_ROWS", 6)
    ordered_group_jobs = [
        job for job, function in JOBS.items() if "OrderedGroups" in function.__globals__
    ]
    assert {"freight_allocation", "product_history"} < set(
        map_concurrently(spark, ordered_group_jobs, check_job)
    )
