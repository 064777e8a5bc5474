"""Schema inference for delimited files.

Unlike Spark's built-in inference, this keeps an ID such as ``0114709`` as a string, preserving its leading zero.
"""

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    bool_and,
    coalesce,
    col,
    count_if,
    desc,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from reelgap.functions.dates import parse_iso_date

_INTEGER_PATTERN = r"-?(?:0|[1-9][0-9]{0,17})"

# Candidate types in order of preference. A column that matches none of them falls back to string.
NUMERIC_TYPES = ("bigint", "double")
CANDIDATE_TYPES = (*NUMERIC_TYPES, "date")
MIN_MATCH_RATIO = 0.95

INFERRED_COLUMNS_SCHEMA = "column_no int, column_name string, inferred_type string, n_missing bigint, n_misfit bigint"


def matches_type(value: Column, dtype: str) -> Column:
    """Return whether a string, without trimming, is a valid literal of the given type."""
    match dtype:
        case "bigint":
            return value.rlike(rf"^{_INTEGER_PATTERN}\z")
        case "double":
            return value.rlike(rf"^{_INTEGER_PATTERN}(?:\.[0-9]+)?\z")
        case "date":
            return parse_iso_date(value).isNotNull()
    return lit(True)


def infer_column_types(
    df: DataFrame, types: tuple[str, ...] = CANDIDATE_TYPES
) -> DataFrame:
    """Return the position, inferred type and missing-value count of each column in an all-string DataFrame.

    The inferred type is the first of ``types`` that matches every non-empty value. All rows are checked in one pass.
    """
    column_stats = []
    for position, name in enumerate(df.columns):
        value = df[position]
        type_matches = [
            when(bool_and(when(value != "", matches_type(value, dtype))), dtype)
            for dtype in types
        ]
        column_stats.append(
            struct(
                lit(name).alias("column_name"),
                lit(position + 1).alias("column_no"),
                coalesce(*type_matches, lit("string")).alias("inferred_type"),
                count_if(value.isNull() | (value == "")).alias("n_missing"),
            )
        )
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


class InferredColumn(NamedTuple):
    """An inferred column of a dirty feed, with its counts of empty values and type mismatches."""

    column_no: int
    column_name: str
    inferred_type: str
    n_missing: int
    n_misfit: int


def infer_feed_columns(
    lines: DataFrame, min_match_ratio: float = MIN_MATCH_RATIO
) -> list[InferredColumn]:
    """Infer a dirty feed's schema from rows of ``line_no``, ``raw_line`` and ``fields`` (null if malformed).

    Column names come from the most frequent well-formed header line; without one, the result is empty. Each column gets
    the type that matches the most non-empty values, provided it matches at least ``min_match_ratio`` of them, and is
    otherwise a string. Only lines with the same field count as the header are considered.
    """
    is_header = col("line_no") == 1
    fields = col("fields")
    value = col("value")
    header_counts = (
        lines.filter(is_header & fields.isNotNull())
        .groupBy("raw_line", "fields")
        .count()
    )
    header = header_counts.orderBy(desc("count"), "raw_line").first()
    if header is None:
        return []

    complete_lines = lines.filter(
        ~is_header & (array_size(fields) == len(header.fields))
    )
    type_count_exprs = [
        count_if(matches_type(value, dtype)).alias(dtype) for dtype in CANDIDATE_TYPES
    ]
    grouped_values = complete_lines.select(
        posexplode(fields).alias("place", "value")
    ).groupBy("place")
    counts_df = grouped_values.agg(
        count_if(value == "").alias("empty"),
        count_if(value != "").alias("string"),
        *type_count_exprs,
    )
    counts_by_position = {row.place: row for row in counts_df.collect()}

    inferred_columns = []
    for position, name in enumerate(header.fields):
        counts = counts_by_position.get(position) or dict.fromkeys(counts_df.columns, 0)
        best_type = max(CANDIDATE_TYPES, key=lambda dtype: counts[dtype])
        dtype = (
            best_type
            if counts[best_type]
            and counts[best_type] >= Fraction(str(min_match_ratio)) * counts["string"]
            else "string"
        )
        inferred_columns.append(
            InferredColumn(
                position + 1,
                name,
                dtype,
                counts["empty"],
                counts["string"] - counts[dtype],
            )
        )
    return inferred_columns
