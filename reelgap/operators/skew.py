"""Skew-aware joins that keep partitions balanced when one key holds a large share of the rows.

Most operators avoid skew by aggregating before they join. These helpers cover the remaining row-level
lookups. Adaptive query execution cannot be relied on there: it does not split a skewed join when the
other side is an aggregate, or when the next step needs the same partitioning.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from reelgap.operators.reshape import join_null_safe, create_small_dataframe
from reelgap.session import setting
from reelgap.sources.observed import WriteMetrics
from reelgap.sources.scratch import materialize

# A key is hot once it exceeds a quarter of an average shuffle partition, and is salted into buckets of that size.
PIECES_PER_PARTITION = 4
MIN_PIECE_ROWS = 1000
# Approximate ratio of in-memory size to Parquet file size. Spark assumes a ratio of 1.
PARQUET_EXPANSION_FACTOR = 16
# Broadcasting this many keys, with no other columns, takes about 100 MB per executor.
MAX_EXCEPTIONS = 1_000_000


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the size of the largest input to ``rows`` from plan statistics, without running a job."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return max(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def limit_broadcast_size(spark: SparkSession) -> AbstractContextManager:
    """Temporarily scale down the auto-broadcast threshold so that it limits in-memory size rather than on-disk size.

    Every broadcast passes through the driver, and a job that writes many tables concurrently creates dozens of them.
    """

    def get_scaled_threshold() -> str:
        return str(
            spark._jconf.autoBroadcastJoinThreshold() // PARQUET_EXPANSION_FACTOR
        )

    return setting(spark, "spark.sql.autoBroadcastJoinThreshold", get_scaled_threshold)


def exceptions(keys: DataFrame) -> DataFrame | None:
    """Materialize the few keys that need special handling and mark them for broadcast, so other rows avoid a shuffle.

    Return None if there are too many to broadcast; the caller then falls back to a full shuffle.
    """
    write_metrics = WriteMetrics({"n_keys": count("*")})
    keys = materialize(write_metrics.attach(keys), "exceptions")
    observed = write_metrics.read()
    n_keys = observed["n_keys"] if observed else keys.count()
    return broadcast(keys) if n_keys <= MAX_EXCEPTIONS else None


def narrow_semi_join(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Semi join a wide, stored table where nearly all rows match, shuffling only its keys to find unmatched rows."""
    unmatched_keys = exceptions(rows.select(*key).join(lookup, list(key), "left_anti"))
    if unmatched_keys is None:
        return rows.join(lookup, list(key), "left_semi")
    return join_null_safe(rows, unmatched_keys, key, "left_anti").select(
        *key, *rows.drop(*key).columns
    )


def _estimate_plan_bytes(rows: DataFrame) -> int:
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


class HotKeys:
    """Detect and salt a table's skewed keys. Keys are counted once, lazily, when a join first needs them.

    If ``rows`` is pre-aggregated, ``count_col`` names its row count column.
    """

    def __init__(
        self, rows: DataFrame, key: str | Sequence[str], count_col: str | None = None
    ):
        self.key = [key] if isinstance(key, str) else list(key)
        self._rows = rows
        self._size = F.sum(count_col) if count_col else count("*")

    @cached_property
    def _salts(self) -> DataFrame | None:
        """The salt count for each hot key, or None. By construction, at most four keys per shuffle partition."""
        spark = self._rows.sparkSession
        size = col("_size")
        key_sizes = self._rows.groupBy(*self.key).agg(self._size.alias("_size"))
        n_buckets = (
            int(spark.conf.get("spark.sql.shuffle.partitions")) * PIECES_PER_PARTITION
        )
        target_size = key_sizes.agg(F.sum(size)).scalar() / n_buckets
        salts = key_sizes.select(
            *self.key,
            ceil(size / greatest(target_size, lit(MIN_PIECE_ROWS))).alias("_salts"),
        )
        hot_keys = salts.filter(col("_salts") > 1).collect()
        return (
            broadcast(create_small_dataframe(spark, hot_keys, salts.schema.toDDL()))
            if hot_keys
            else None
        )

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join rows with these hot keys to a lookup with few rows per key. Supports inner, left, semi and anti joins.

        A hot key's rows are distributed across several salts, and its lookup rows are replicated to each salt.
        Salting is skipped if the input is small enough for one task or Spark will broadcast the lookup.
        """
        threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
        if (
            estimate_input_bytes(self._rows) <= threshold
            or _estimate_plan_bytes(lookup) <= threshold
        ):
            return rows.join(lookup, self.key, how)
        return (
            self.deal(rows).join(self.copy(lookup), self.salted_key, how).drop("_salt")
        )

    @property
    def salted_key(self) -> list[str]:
        return self.key if self._salts is None else [*self.key, "_salt"]

    def deal(self, rows: DataFrame) -> DataFrame:
        """Assign each row one of its key's salts."""
        # Unlike a random salt, this is deterministic across task retries. The row hash splits a key that
        # arrives in one partition, and the source partition id separates identical rows.
        return self._salted(
            rows, pmod(xxhash64(spark_partition_id(), *rows.columns), "_salts")
        )

    def copy(self, lookup: DataFrame) -> DataFrame:
        """Replicate each lookup row once per salt of its key."""
        return self._salted(lookup, explode(sequence(lit(0), col("_salts") - 1)))

    def _salted(self, side: DataFrame, salt: Column) -> DataFrame:
        if self._salts is None:
            return side
        with_salt_counts = join_null_safe(side, self._salts, self.key, "left").fillna(
            1, ["_salts"]
        )
        return with_salt_counts.withColumn("_salt", salt).drop("_salts")


def skew_aware_join(
    rows: DataFrame, lookup: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform ``rows.join(lookup, key, how)``, salting the join key if ``rows`` has hot keys."""
    return HotKeys(rows, key).join(rows, lookup, how)
