"""Test each catalog job against its reference SQL, if any, on sample, edge-case and empty tables."""

import sys
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from starloom.execution import materialize
from starloom.queries import catalog
from tests.helpers import assert_matches_sql, get_physical_plan

JOBS = catalog()


def assert_scalable_plan(df):
    plan = get_physical_plan(df)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan


@pytest.fixture(scope="module")
def inspected_writes():
    """Check the plan of every intermediate table a job materializes, since its final plan only scans them."""
    original_write = DataFrameWriter.parquet

    def inspect_and_write(writer, path):
        assert_scalable_plan(writer._df)
        original_write(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", inspect_and_write)
        yield


def check(spark, folder, name, has_rows):
    result = JOBS[name](spark, folder)
    assert_scalable_plan(result)
    sql = getattr(sys.modules[JOBS[name].__module__], f"{name.upper()}_SQL", None)
    if sql:
        assert_matches_sql(result, sql, folder)
    else:
        assert bool(result.collect()) == has_rows


@pytest.fixture(scope="module")
def checks(
    request,
    inspected_writes,
    spark,
    cluster_like,
    small_folder,
    odd_folder,
    empty_folder,
):
    """Run the selected checks concurrently, since query planning dominates the runtime on such small inputs."""
    setups = {
        "sample": (spark, small_folder),
        "odd": (cluster_like, odd_folder),
        "empty": (spark, empty_folder),
    }
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_job
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (name, tables): pool.submit(
                check, *setups[tables], name, has_rows=tables != "empty"
            )
            for name, tables in (
                (case["name"], case["tables"]) for case in selected_cases
            )
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job(checks, name, tables):
    checks[name, tables].result()


def test_detects_cross_join_in_materialized_step(spark, inspected_writes):
    with pytest.raises(AssertionError):
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")))
