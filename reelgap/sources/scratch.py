"""Scratch storage for intermediate results in the shared checkpoint directory, which survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from reelgap.sources.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions fall back to a temporary directory."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise ValueError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="reelgap-"))
    return context.getCheckpointDir()


@cache
def _get_scratch_root(spark: SparkSession, shared: str) -> str:
    return Folder(spark, shared).temporary_child("reelgap").path


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path whose contents are kept until the application exits."""
    return (
        f"{_get_scratch_root(spark, get_checkpoint_dir(spark))}/{label}-{uuid4().hex}"
    )


def materialize(
    rows: DataFrame,
    label: str = "rows",
    compression: str | None = None,
    rows_per_file: int | None = None,
) -> DataFrame:
    """Write ``rows`` to scratch storage and return a DataFrame that reads them back.

    This truncates the lineage like a reliable checkpoint. Using Parquet also enables column pruning downstream
    and lets Spark choose join strategies from the actual size. Spark limits the number of files per task, so
    ``rows_per_file`` bounds the size of read tasks when rows are far larger in memory than on disk.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    writer = (
        rows.write.option("maxRecordsPerFile", rows_per_file)
        if rows_per_file
        else rows.write
    )
    writer.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def materialized(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` and delete the files on exit, so that long-running jobs do not fill scratch storage."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    try:
        rows.write.parquet(path)
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        _remove_scratch(spark, path)


def _remove_scratch(spark: SparkSession, path: str) -> None:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
        hadoop_path, True
    )


class WorkingTable:
    """Intermediate state of an iterative algorithm. Stores at most two versions, regardless of the iteration count."""

    def __init__(self, label: str):
        self._label = label
        self._written: str | None = None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Materialize and return ``rows``, which may depend on the previous version, and delete that version."""
        spark = rows.sparkSession
        path = new_scratch_path(spark, self._label)
        rows.write.parquet(path)
        if self._written:
            _remove_scratch(spark, self._written)
        self._written = path
        return spark.read.schema(rows.schema).parquet(path)
