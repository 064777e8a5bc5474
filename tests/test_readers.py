"""Tests for the delimited file readers on small inputs. The malformed lines are synthetic."""

import csv
import gzip
import io
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from reelgap.sources import feeds
from reelgap.sources.inference import infer_column_types
from tests.support import assert_rows, collect_sorted_rows


def count_non_empty_partitions(df) -> int:
    return len(set(df.select(spark_partition_id()).collect()))


def test_malformed_movie_lines_are_quarantined_with_file_and_line_number(table):
    lines = ["1::Up (2009)::Comedy", "2::", "#3::x::y", "4::a::b::c", "5::::"]
    numbered_lines = [
        ("list", "movies.dat", line_no, line)
        for line_no, line in enumerate(lines, start=1)
    ]
    parsed_df = feeds.parse_old_movie_list(
        table(
            "feed string, file_name string, line_no bigint, raw_line string",
            *numbered_lines
        )
    )
    assert collect_sorted_rows(
        feeds.filter_valid_lines(parsed_df), "movie_id", "title"
    ) == [(1, "Up (2009)"), (5, None)]
    assert_rows(feeds.filter_malformed_lines(parsed_df), numbered_lines[1:4])


def test_column_types_are_inferred_from_all_values(table):
    rows = [("1", "1", "1", None, "1")] * 50 + [
        ("-0", "2.5", "0114709", "", "1" * 19),
        ("", None, "1", None, "1"),
    ]
    inferred_df = infer_column_types(
        table(
            "whole string, mixed string, padded string, blank string, huge string",
            *rows
        )
    )
    expected = [
        ("whole", "bigint", 1),
        ("mixed", "double", 1),
        ("padded", "string", 0),
        ("blank", "string", 52),
    ]
    assert_rows(inferred_df.drop("column_no"), [*expected, ("huge", "string", 0)])
