"""Tests for when an archived log is repartitioned before parsing, using synthetic log lines."""

import pytest
from pyspark.sql.functions import col, lit

from reelgap.sources.lookup_log import read_archived_log


@pytest.mark.parametrize("has_file_per_core", [False, True])
def test_archive_is_repartitioned_only_with_fewer_files_than_cores(
    spark, tmp_path, has_file_per_core
):
    n_files = spark.sparkContext.defaultParallelism - (not has_file_per_core)
    path = str(tmp_path / "log.parquet")
    columns = (
        lit("movie-1.jsonl").alias("file_name"),
        col("id").alias("line_no"),
        lit("{}").alias("raw_line"),
    )
    spark.range(0, 1000, numPartitions=n_files).select(*columns).write.parquet(path)
    lines = read_archived_log(spark, path)
    assert (
        "Exchange" in lines._jdf.queryExecution().executedPlan().toString()
    ) != has_file_per_core
    assert lines.count() == 1000
