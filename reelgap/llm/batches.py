"""Batch size settings for rows that contain whole documents."""

from pyspark.sql import SparkSession

SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def use_small_batches(spark: SparkSession) -> None:
    """Use small Arrow and Parquet batches for the rest of the session, without overriding the caller's settings.

    Spark's default batch sizes assume narrow rows. Ten thousand documents take tens of megabytes, with several copies
    held off-heap, and Arrow's default allocator retains that memory after use. These settings do not affect results.
    """
    for key, value in SMALL_BATCH_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    spark.sparkContext.environment.setdefault("ARROW_DEFAULT_MEMORY_POOL", "system")
