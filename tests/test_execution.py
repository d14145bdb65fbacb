from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from starloom.errors import StorageError
from starloom.execution import (
    run_concurrently,
    materialize,
    scratch_path,
    scratch_scope,
)
from starloom.plans.reports import compute_monthly_revenue
from starloom.session import changed_settings
from starloom.sources.shop import read_shop
from tests.helpers import get_physical_plan


def get_first_input_file(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path)


def test_scratch_scope_cleans_up_only_its_own_tables_across_threads(spark):
    outer_file = get_first_input_file(materialize(spark.range(1)))
    with scratch_scope():
        (inner_file,) = run_concurrently(
            spark, [lambda: get_first_input_file(materialize(spark.range(1)))]
        )
        assert inner_file.exists()
    assert outer_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert outer_file.exists() and not inner_file.exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="made-up", getCheckpointDir=lambda: None
    )
    with pytest.raises(StorageError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=context, conf={}), "table")


def test_concurrent_jobs_preserve_result_order_and_inherit_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("team", "sales")
    assert run_concurrently(
        spark, [lambda: context.getLocalProperty("team"), spark.range(3).count]
    ) == ["sales", 3]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1 / 0])


def test_reports_use_column_pruning_and_predicate_pushdown(spark, small_folder):
    with changed_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(
            compute_monthly_revenue(read_shop(spark, small_folder))
        )
    assert "IsNotNull(product_category_name)" in plan
    assert "product_weight_g" not in plan and "customer_id" not in plan
