"""General-purpose DataFrame helpers for unions, pivots and counts."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelgap.functions.numeric import percent


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers on the executors."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_with_label(label_col: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables with the same schema, adding a leading column that identifies each row's source."""
    labeled_dfs = [
        df.select(lit(name).alias(label_col), "*") for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, labeled_dfs)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def row_count(df: DataFrame) -> Column:
    """Return the row count as a scalar subquery, for use as a denominator without an action or a join."""
    return df.agg(count("*")).scalar()


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join using null-safe equality, keeping the left side's join key columns."""
    right_aliases = {name: f"_other_{name}" for name in key}
    conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def have_same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Test whether two tables with the same schema are equal as multisets, by comparing sums of 64-bit row hashes."""
    columns = [col(name) for name in left.columns]
    # xxhash64 skips nulls, so include null flags to capture their positions.
    row_hash = xxhash64(*columns, *[column.isNull() for column in columns]).cast(
        "decimal(20,0)"
    )
    signed_hashes = left.select(row_hash.alias("hash")).union(right.select(-row_hash))
    return not signed_hashes.agg(F.sum("hash")).first()[0]


def explode_by_grain(
    df: DataFrame, buckets: Mapping[str, Column], label: str = "grain"
) -> DataFrame:
    """Explode each row into one row per grain with a non-null ``bucket``, so one aggregation covers all grains."""
    structs = [
        struct(lit(grain).alias(label), bucket.cast("string").alias("bucket"))
        for grain, bucket in buckets.items()
    ]
    return df.select("*", inline(array(*structs))).where(col("bucket").isNotNull())


def count_by_condition(
    df: DataFrame,
    conditions: Mapping[str, Column],
    by: Sequence[str] = (),
    total: str = "n_rows",
) -> DataFrame:
    """Count the rows in each group, in total and for each named condition."""
    count_exprs = [
        count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    return df.groupBy(*by).agg(count("*").alias(total), *count_exprs)


def with_percentages(
    counts: DataFrame, total: str, suffixes: Iterable[str]
) -> DataFrame:
    """Add ``pct_<suffix>``, the column ``n_<suffix>`` as a percentage of ``total``."""
    return counts.withColumns(
        {f"pct_{suffix}": percent(f"n_{suffix}", total) for suffix in suffixes}
    )


def with_share(
    counts: DataFrame, count_col: str, output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add each row's percentage of the ``count_col`` total. Use only on small aggregates, not on raw rows."""
    return counts.withColumn(
        output_col,
        percent(count_col, F.sum(count_col).over(Window.partitionBy(*within))),
    )


def build_frequency_table(
    df: DataFrame, key: str | Column, count_col: str = "n_titles"
) -> DataFrame:
    """Count rows per key and add their percentage of the total as ``pct``."""
    return with_share(
        df.groupBy(key).agg(count("*").alias(count_col)), count_col, "pct"
    )


def count_table_rows(
    tables: Mapping[str, DataFrame],
    null_cells: bool = False,
    counted: Mapping[str, int | None] | None = None,
) -> DataFrame:
    """Return each table's ``row_count`` and, optionally, its ``null_cells`` count across all columns.

    ``counted`` holds row counts collected at write time; those tables are scanned only if ``null_cells`` is set.
    """

    def compute_stats(df: DataFrame, known_count: int | None) -> DataFrame:
        if known_count is not None and not null_cells:
            return create_small_dataframe(
                df.sparkSession, [(known_count,)], "row_count bigint"
            )
        n_rows = count("*")
        null_exprs = (
            [sum(n_rows - count(name) for name in df.columns).alias("null_cells")]
            if null_cells
            else []
        )
        return df.agg(n_rows.alias("row_count"), *null_exprs)

    counted = counted or {}
    return union_with_label(
        "table_name",
        {name: compute_stats(df, counted.get(name)) for name, df in tables.items()},
    )


def handle_small_cells(
    cells: DataFrame,
    min_size: int,
    mode: Literal["drop", "flag", "mask"] = "drop",
    measures: Sequence[str] = (),
    size_col: str = "n_titles",
) -> DataFrame:
    """Handle cells below the minimum sample size: drop them, flag them as ``small_sample``, or null their measures."""
    meets_min_size = col(size_col) >= min_size
    match mode:
        case "drop":
            return cells.where(meets_min_size)
        case "flag":
            return cells.withColumn("small_sample", ~meets_min_size)
        case "mask":
            return cells.withColumns(
                {name: when(meets_min_size, col(name)) for name in measures}
            )
    raise ValueError(f"Unknown mode {mode!r}")


def filter_complete_groups(
    cells: DataFrame, group_col: str, min_size: int, size_col: str = "n_titles"
) -> DataFrame:
    """Keep only groups in which every cell meets ``min_size``. Missing cells do not disqualify a group."""
    min_cell_size = F.min(size_col).over(Window.partitionBy(group_col))
    return (
        cells.withColumn("_smallest", min_cell_size)
        .where(col("_smallest") >= min_size)
        .drop("_smallest")
    )


def pivot_wide(
    df: DataFrame,
    index: Sequence[str],
    pivot_col: str,
    labels: Sequence,
    measures: Mapping[str, str],
    fill=None,
) -> DataFrame:
    """Pivot long to wide in one aggregation. ``measures`` maps each value column to a name pattern such as ``z_{}``."""
    pivot_exprs = {
        pattern.format(label): coalesce(
            F.max(when(col(pivot_col) == label, col(measure))), lit(fill)
        )
        for measure, pattern in measures.items()
        for label in labels
    }
    return df.groupBy(*index).agg(*alias_columns(pivot_exprs))


def unpivot_measures(
    df: DataFrame, id_cols: Sequence[str], measures: Mapping[str, str], value_col: str
) -> DataFrame:
    """Unpivot wide to long: one row per source column in ``measures``, with its label in ``measure``."""
    renamed = df.select(
        *id_cols, *[col(source).alias(label) for source, label in measures.items()]
    )
    return renamed.unpivot(list(id_cols), list(measures.values()), "measure", value_col)
