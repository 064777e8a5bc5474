"""Load dirty CSV feeds with no declared schema into typed bronze tables, quarantining invalid rows."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, format_string, get, lit, when

from reelgap.functions.text import csv_fields, empty_to_null
from reelgap.operators.reshape import create_small_dataframe
from reelgap.session import run_concurrently
from reelgap.sources.inference import (
    INFERRED_COLUMNS_SCHEMA,
    MIN_MATCH_RATIO,
    InferredColumn,
    infer_feed_columns,
    matches_type,
)
from reelgap.sources.lake import BRONZE, REPORTS, Lake, Layout
from reelgap.sources.scratch import materialize

LINE_KEY = ("file_name", "line_no")
FEED_COLUMNS_SCHEMA = (
    f"feed string, {INFERRED_COLUMNS_SCHEMA}, n_loaded bigint, n_rejected bigint"
)


def load_undeclared_feeds(
    lake: Lake, feeds: Mapping[str, DataFrame], min_share: float = MIN_MATCH_RATIO
) -> DataFrame:
    """Load feeds of numbered lines and return one row per inferred column, as stored in ``reports/feed_columns``.

    An inferred type must match at least ``min_share`` of a column's values. Each feed overwrites two bronze tables:
    ``feed_<name>`` holds the valid rows, with empty fields as null, and ``feed_<name>_rejected`` holds the invalid
    rows with their rejection reasons.
    """
    if not 0 < min_share <= 1:
        raise ValueError(
            "The share of values that a type must fit has to lie above 0 and at most at 1"
        )
    if invalid_names := [
        name for name in feeds if not re.fullmatch(r"\w+(?<!_rejected)", name)
    ]:
        raise ValueError(f"These feed names cannot name a table: {invalid_names}")

    results = run_concurrently(
        lake.spark, lambda name: _load_feed(lake, name, feeds[name], min_share), feeds
    )
    report_table = lake.table(REPORTS, "feed_columns")
    partitions = [(name,) for name in feeds]
    columns_df = create_small_dataframe(
        lake.spark, [row for rows in results for row in rows], FEED_COLUMNS_SCHEMA
    )
    report_table.replace_partitions(columns_df, partitions, Layout(["feed"]))
    return report_table.read(partitions=partitions)


def _load_feed(
    lake: Lake, name: str, lines_df: DataFrame, min_share: float
) -> list[tuple]:
    lines_df = materialize(
        lines_df.select(*LINE_KEY, "raw_line", csv_fields("raw_line").alias("fields")),
        "feed-fields",
    )
    columns = infer_feed_columns(lines_df, min_share)
    checked_df = lines_df.filter(col("line_no") != 1).withColumn(
        "reason", _rejection_reason(columns)
    )

    typed_cols = [
        _field_value(column).try_cast(column.inferred_type) for column in columns
    ]
    valid_df = (
        checked_df.filter(col("reason").isNull())
        .select(*LINE_KEY, *typed_cols)
        .toDF(*_sanitize_column_names(columns))
    )
    rejected_df = checked_df.filter(col("reason").isNotNull()).select(
        *LINE_KEY, "reason", "raw_line"
    )

    def write_and_count(output: tuple[str, DataFrame]) -> int:
        stored_table = lake.table(BRONZE, output[0])
        return stored_table.read(stored_table.replace(output[1])).count()

    row_counts = run_concurrently(
        lake.spark,
        write_and_count,
        [(f"feed_{name}", valid_df), (f"feed_{name}_rejected", rejected_df)],
    )
    return [(name, *column, *row_counts) for column in columns]


def _field_value(column: InferredColumn) -> Column:
    return empty_to_null(get("fields", column.column_no - 1))


def _rejection_reason(columns: Sequence[InferredColumn]) -> Column:
    """Return a column with each line's first validation error, or null if the line is valid."""
    if not columns:
        return lit("the feed has no header")
    n_fields = array_size("fields")
    reason = when(n_fields.isNull(), "malformed quotes")
    reason = reason.when(
        n_fields != len(columns),
        format_string(f"%d fields instead of {len(columns)}", n_fields),
    )
    for column in columns:
        is_type_mismatch = _field_value(column).isNotNull() & ~matches_type(
            _field_value(column), column.inferred_type
        )
        reason = reason.when(
            is_type_mismatch, f"{column.column_name} is no {column.inferred_type}"
        )
    return reason


def _sanitize_column_names(columns: Sequence[InferredColumn]) -> list[str]:
    """Return unique, SQL-safe column names, since header fields may be empty, duplicated or contain punctuation."""
    names = list(LINE_KEY)
    for column in columns:
        name = (
            re.sub(r"\W+", "_", column.column_name).strip("_")
            or f"column_{column.column_no}"
        )
        while name.lower() in map(str.lower, names):
            name = f"{name}_{column.column_no}"
        names.append(name)
    return names
