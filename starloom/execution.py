"""Helpers for materializing intermediate tables on shared storage, estimating sizes and running concurrent jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import reduce
from threading import Lock
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.errors import StorageError
from starloom.functions.columns import as_struct
from starloom.storage import TempFolder, literal_path

MAX_CONCURRENT_JOBS = 10
MAX_LOOKUP_BROADCAST_BYTES = 16 * 1024 * 1024

_scratch_roots: dict[tuple[str, str], TempFolder] = {}
_scratch_lock = Lock()
_scoped_folders: ContextVar[list[TempFolder] | None] = ContextVar(
    "scoped_folders", default=None
)


def _get_shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise StorageError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def _get_scratch_root(spark: SparkSession) -> str:
    shared_dir = _get_shared_dir(spark)
    cache_key = (spark.sparkContext.applicationId, shared_dir)
    with _scratch_lock:
        if cache_key not in _scratch_roots:
            _scratch_roots[cache_key] = TempFolder(spark, shared_dir, "starloom")
            _scratch_roots[cache_key].remove_at_exit()
        return _scratch_roots[cache_key].path


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path under ``spark.checkpoint.dir`` that lasts as long as the application."""
    return f"{_get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def table_writer(df: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer using the session's codec, or zstd if unset, since Snappy cannot compress keys."""
    return df.write.option(
        "compression",
        df.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd"),
    )


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, into a Parquet table under ``spark.checkpoint.dir``, and return its scan.

    Unlike a cache, the table outlives lost executors. Later steps read only the columns they need,
    and the planner knows its true size when it chooses between a broadcast and a shuffle.
    """
    spark = df.sparkSession
    folder = TempFolder(spark, _get_scratch_root(spark), "step")
    scope = _scoped_folders.get()
    if scope is not None:
        scope.append(folder)
    table_writer(df).parquet(folder.path)
    return spark.read.schema(df.schema).parquet(literal_path(folder.path))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete tables materialized inside the block on block exit instead of application exit."""
    folders: list[TempFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize_steps(
    df: DataFrame,
    steps: Iterable[Callable[[DataFrame], DataFrame]],
    until: Callable[[DataFrame], bool] | None = None,
) -> DataFrame:
    """Apply ``steps`` in order and materialize each result, stopping early if a result satisfies ``until``.

    Once a result is written, the previous result and the step's intermediate tables are deleted.
    """
    result_folders: list[TempFolder] = []
    try:
        for step in steps:
            with scratch_scope():
                step_folders = _scoped_folders.get()
                df = materialize(step(df))
                result_folders, step_folders[-1:] = step_folders[-1:], result_folders
            if until is not None and until(df):
                break
    finally:
        if (scope := _scoped_folders.get()) is not None:
            scope += result_folders
    return df


def run_concurrently(
    spark: SparkSession, tasks: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in input order.

    This prevents one job's straggler tasks from leaving the rest of the cluster idle. The threads inherit
    the caller's job group and scratch scope.
    """
    inherit = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(copy_context().run, inherit(task)) for task in tasks]
        return [future.result() for future in futures]


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate for ``df`` without triggering a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the estimated size of ``df`` is within the auto-broadcast join threshold."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _to_arrow_table(rows: Sequence[tuple], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from Python tuples, using Arrow to avoid starting a Python worker."""
    struct_type = as_struct(schema)
    return spark.createDataFrame(_to_arrow_table(rows, struct_type), struct_type)


def create_lookup_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a lookup DataFrame like ``create_local_df``, with a broadcast hint up to ``MAX_LOOKUP_BROADCAST_BYTES``.

    Larger tables get no hint so that joins can shuffle them instead.
    """
    struct_type = as_struct(schema)
    arrow_table = _to_arrow_table(rows, struct_type)
    lookup_df = spark.createDataFrame(arrow_table, struct_type)
    return (
        broadcast(lookup_df)
        if arrow_table.nbytes <= MAX_LOOKUP_BROADCAST_BYTES
        else lookup_df
    )


def union_all(dfs: Iterable[DataFrame], fill_absent: bool = False) -> DataFrame:
    """Union ``dfs`` by column name. If ``fill_absent`` is set, fill missing columns with null."""
    return reduce(lambda left, right: left.unionByName(right, fill_absent), dfs)
