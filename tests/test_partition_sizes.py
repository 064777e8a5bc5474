"""A partition that is small on disk but large in memory must not be written by a single task."""

from pyspark.sql.functions import input_file_name, lit, repeat

from reelgap.operators.skew import estimate_input_bytes
from reelgap.sources.lake import Lake, Layout
from reelgap.sources.scratch import materialize


def test_highly_compressible_partition_is_split_by_in_memory_size(
    spark, configure, tmp_path
):
    columns = "id", lit(1).alias("hour"), repeat(lit("x"), 200).alias("text")
    df = materialize(spark.range(0, 20_000, numPartitions=1).select(*columns))
    # Mimic a streaming query, where adaptive query execution is disabled.
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.files.maxPartitionBytes": str(2 * estimate_input_bytes(df)),
        }
    )
    stored_table = Lake(spark, str(tmp_path)).table("bronze", "records")
    stored_table.replace(df, Layout(["hour"]))
    rows_per_file = [
        count
        for _, count in stored_table.read().groupBy(input_file_name()).count().collect()
    ]
    assert sum(rows_per_file) == 20_000
    assert max(rows_per_file) < 5000
