"""Helpers that avoid recomputation within a row, within a job, and after executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode

from undertone.sources.files import HadoopFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Paths of the DataFrames checkpointed or staged by this process, and those created by the current stage_result call.
_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_INTERMEDIATE_PATHS: ContextVar[list[str]] = ContextVar("on_the_way")


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory for intermediate data that is shared by all executors.

    Raises:
        RuntimeError: If none is configured on a cluster. Only local mode falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="undertone-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory, truncating its lineage."""
    get_shared_folder(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    return _register_path(
        checkpointed_df,
        checkpointed_df._jdf.queryExecution()
        .analyzed()
        .rdd()
        .getCheckpointFile()
        .get(),
    )


def checkpoint_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Run :func:`checkpoint` and return the result with a dict of the named aggregates computed over it."""
    checkpointed_df = checkpoint(rows)
    [metrics] = checkpointed_df.agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    ).collect()
    return checkpointed_df, metrics.asDict()


def stage(rows: DataFrame) -> DataFrame:
    """Write the DataFrame as Parquet to the shared directory and read it back.

    Unlike a checkpoint, a staged table has size statistics and supports column pruning.
    """
    path = new_scratch_folder(rows.sparkSession, "stage")
    rows.write.parquet(path)
    return _register_path(
        rows.sparkSession.read.schema(rows.schema).parquet(path), path
    )


def stage_result(build_fn: Callable[..., DataFrame], *args: object) -> DataFrame:
    """Stage the result of ``build_fn``, then delete the intermediate checkpoints and staged tables it created."""
    intermediate_paths: list[str] = []
    token = _INTERMEDIATE_PATHS.set(intermediate_paths)
    try:
        rows = build_fn(*args)
    finally:
        _INTERMEDIATE_PATHS.reset(token)
    staged_df = stage(rows)
    for path in intermediate_paths:
        HadoopFolder(rows.sparkSession, path).remove()
    return staged_df


def release(*dfs: DataFrame) -> None:
    """Delete the files of checkpointed or staged DataFrames, which must not be read again. Others are ignored."""
    for df in dfs:
        if path := _MATERIALIZED_PATHS.pop(df, None):
            HadoopFolder(df.sparkSession, path).remove()


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield the result of :func:`stage` and delete its files on exit."""
    staged_df = stage(rows)
    try:
        yield staged_df
    finally:
        release(staged_df)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def with_computed_column(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add or replace an expensive column, ensuring it is evaluated only once per row.

    Predicate pushdown duplicates a regular column's expression into the filter. Wrapping the expression in a generator
    (``explode``) blocks the pushdown.
    """
    return rows.withColumn(name, explode(array(expr)))


def with_computed_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once per row using :func:`with_computed_column` and expand its fields into columns."""
    computed_df = with_computed_column(rows, "_computed", struct)
    field_names = computed_df.schema["_computed"].dataType.names
    return computed_df.withColumns(
        {name: col(f"_computed.{name}") for name in field_names}
    ).drop("_computed")


def _register_path(df: DataFrame, path: str) -> DataFrame:
    _MATERIALIZED_PATHS[df] = path
    _INTERMEDIATE_PATHS.get([]).append(path)
    return df
