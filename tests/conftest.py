from __future__ import annotations

import os
from pathlib import Path

import pytest

from starloom.operators.skew import MIN_TABLE_BYTES_SETTING, SLICE_ROWS_SETTING
from starloom.session import build_session
from tests import made_up_shop

# Force small inputs through the large-table code paths, under deliberately unfavourable session settings.
CLUSTER_LIKE_SETTINGS = {
    SLICE_ROWS_SETTING: "5",
    MIN_TABLE_BYTES_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "America/New_York",
    "spark.sql.ansi.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[8]",
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.checkpoint.dir": str(folder / "checkpoints"),
            "spark.sql.warehouse.dir": str(folder / "catalog"),
            "spark.sql.leafNodeDefaultParallelism": "3",
            "spark.ui.enabled": "false",
            "spark.sql.ui.retainedExecutions": "20",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def cluster_like(spark):
    session = spark.newSession()
    for name, value in CLUSTER_LIKE_SETTINGS.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(params=["spark", "cluster_like"])
def any_spark(request):
    """Run the test with both the default and the cluster-like Spark session."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_folder(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def medium_folder(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    return made_up_shop.write_tables(
        tmp_path_factory.mktemp("odd"), made_up_shop.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return made_up_shop.write_tables(
        tmp_path_factory.mktemp("empty"), made_up_shop.make_empty_tables()
    )
