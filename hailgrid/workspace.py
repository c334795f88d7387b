"""Intermediate tables, stored in the cluster's shared directory so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from typing import Any
from uuid import uuid4

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from hailgrid.filesystem import Folder, ScratchDirectory

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_AQE_INITIAL_PARTITIONS_KEY = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_DEFAULT_SHUFFLE_PARTITIONS = 200
_SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

_table_folder: ContextVar[str | None] = ContextVar("table_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not _is_local(spark):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="hailgrid-"))
    return context.getCheckpointDir()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


@cache
def _get_application_folder(context: SparkContext, parent: str) -> str:
    scratch_dir = ScratchDirectory(
        Folder(SparkSession.active(), parent), f"hailgrid-{context.applicationId}"
    )
    scratch_dir.create()
    scratch_dir.remove_at_exit()
    return scratch_dir.path


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage that lasts for the lifetime of the Spark application."""
    parent = _table_folder.get() or _get_application_folder(
        spark.sparkContext, get_shared_folder(spark)
    )
    return f"{parent}/{prefix}-{uuid4().hex}"


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so that long-running jobs do not accumulate it."""
    parent = _get_application_folder(spark.sparkContext, get_shared_folder(spark))
    scratch_dir = ScratchDirectory(Folder(spark, parent), "step")
    token = _table_folder.set(scratch_dir.path)
    try:
        yield
    finally:
        _table_folder.reset(token)
        scratch_dir.remove()


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write `rows` to Parquet and read it back, so that it is computed only once.

    This truncates the lineage and gives the optimizer the table's actual size, so that
    broadcast decisions do not rely on an estimate.
    """
    spark = rows.sparkSession
    path = make_scratch_path(spark, "table")
    rows.write.option(_SUCCESS_MARKER_KEY, False).parquet(
        path, partitionBy=partition_by
    )
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and also return table-level metrics observed during the write."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_columns)), observation.get


def observed(observation: Observation) -> dict[str, Any]:
    """Return the observed metrics, or an empty dict if Spark pruned the observed stage as empty."""
    return observation.get if observation._jo.getRow().length() else {}


def materialize_with_count(
    rows: DataFrame, where: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize `rows` and also return the row count, counting only rows matching `where` if given."""
    count_expr = count("*") if where is None else count_if(where)
    materialized_df, metrics = materialize_with_metrics(rows, n_rows=count_expr)
    return materialized_df, metrics["n_rows"]


class IterationCheckpoint:
    """Checkpoint for an iterative algorithm that keeps only the latest state on disk."""

    def __init__(self, spark: SparkSession):
        self._parent = Folder(spark, make_scratch_path(spark, "loop"))
        self._latest: ScratchDirectory | None = None

    def advance(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like `materialize_with_metrics`, but invalidates the DataFrame returned by the previous call."""
        version_dir = ScratchDirectory(self._parent, "version")
        token = _table_folder.set(version_dir.path)
        try:
            result = (
                materialize_with_metrics(rows, **metrics)
                if metrics
                else (materialize(rows), {})
            )
        finally:
            _table_folder.reset(token)
        if self._latest:
            self._latest.remove()
        self._latest = version_dir
        return result


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        inherit_properties = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, inherit_properties(job)) for job in jobs
        ]
        return [future.result() for future in futures]


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, for compute-heavy steps with small inputs.

    Adaptive query execution coalesces partitions by input size, which would limit their parallelism.
    """
    spark = rows.sparkSession
    for conf_key in (_AQE_INITIAL_PARTITIONS_KEY, _SHUFFLE_PARTITIONS_KEY):
        if num_partitions := spark.conf.get(conf_key, None):
            return int(num_partitions)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        parallelism
        if _is_local(spark)
        else max(parallelism, _DEFAULT_SHUFFLE_PARTITIONS)
    )


@contextmanager
def pinned_shuffle_width(rows: DataFrame) -> Iterator[None]:
    """Temporarily set the shuffle partition count from `get_shuffle_partitions`, unless already set."""
    conf = rows.sparkSession.conf
    if conf.get(_SHUFFLE_PARTITIONS_KEY, None):
        yield
        return
    conf.set(_SHUFFLE_PARTITIONS_KEY, get_shuffle_partitions(rows))
    try:
        yield
    finally:
        conf.unset(_SHUFFLE_PARTITIONS_KEY)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a table read from too few file splits, ahead of expensive per-row work.

    Large tables already have enough splits and are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )
