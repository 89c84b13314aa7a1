"""Store intermediate results in the shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Sequence
from contextlib import ExitStack
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from prepwright.session import setting
from prepwright.sources.folders import HadoopPath

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master != "local" and not context.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="prepwright-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's checkpoint subdirectory."""
    app_id = spark.sparkContext.applicationId
    return (
        f"{get_checkpoint_dir(spark)}/prepwright-{app_id}/{prefix}-{uuid.uuid4().hex}"
    )


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Materialise ``df`` so that repeated scans do not recompute it.

    Unlike ``DataFrame.checkpoint``, this writes Parquet, so later scans benefit from column pruning
    and accurate size statistics. The files are deleted when the application exits.
    """
    return _write_and_read_back(df, new_scratch_path(df.sparkSession, "step"))


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path, mode="errorifexists")
    HadoopPath(df.sparkSession, path).remove_at_exit()
    return df.sparkSession.read.schema(df.schema).parquet(path)


class ScratchScope(ExitStack):
    """Context manager that frees disk space early during a sequence of large steps.

    Within the scope, Spark deletes each step's shuffle files as soon as the step finishes. Tables created
    with ``table`` are deleted on exit, so use ``checkpoint_to_parquet`` for results that must outlive it.
    """

    def __init__(self, spark: SparkSession):
        super().__init__()
        self._spark = spark
        self._folders: dict[DataFrame, HadoopPath] = {}

    def __enter__(self) -> ScratchScope:
        self.enter_context(setting(self._spark, SHUFFLE_CLEANUP, "true"))
        return self

    def table(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` like ``checkpoint_to_parquet``, but delete the files when the scope exits."""
        path = new_scratch_path(self._spark, "step")
        checkpointed_df = _write_and_read_back(df, path)
        self._folders[checkpointed_df] = HadoopPath(self._spark, path)
        self.callback(self.release, checkpointed_df)
        return checkpointed_df

    def release(self, df: DataFrame) -> None:
        """Immediately delete a table created by this scope. This is a no-op for any other DataFrame."""
        if table_dir := self._folders.pop(df, None):
            table_dir.remove()


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Embed a small table, such as fitted values, in the query plan so that scanning it needs no Python worker."""
    fields = StructType.fromDDL(schema)
    records = [dict(zip(fields.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(fields)), fields
    )
