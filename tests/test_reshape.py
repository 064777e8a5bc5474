"""Tests for the counting and reshaping operators."""

import pytest

from reelgap.operators import reshape
from tests.support import assert_rows


def test_small_cells_are_dropped_flagged_or_masked(table):
    cells = table("n_titles int, mean double", (29, 1.0), (30, 2.0))
    assert_rows(reshape.handle_small_cells(cells, 30), [(30, 2.0)])
    assert_rows(
        reshape.handle_small_cells(cells, 30, "flag"),
        [(29, 1.0, True), (30, 2.0, False)],
    )
    assert_rows(
        reshape.handle_small_cells(cells, 30, "mask", ["mean"]), [(29, None), (30, 2.0)]
    )
    with pytest.raises(ValueError, match="Unknown mode"):
        reshape.handle_small_cells(cells, 30, "hide")


def test_group_is_dropped_for_small_cell_but_not_for_missing_cell(table):
    cells = table(
        "genre string, band int, n_titles int",
        ("thin", 1, 50),
        ("thin", 2, 49),
        ("partial", 1, 50),
    )
    assert_rows(
        reshape.filter_complete_groups(cells, "genre", 50), [("partial", 1, 50)]
    )


def test_pivot_and_unpivot_round_trip(table):
    long_df = table(
        "id int, measure string, value double",
        (1, "a", 0.5),
        (1, "b", 1.5),
        (2, "a", 2.5),
    )
    wide_df = reshape.pivot_wide(
        long_df, ["id"], "measure", ["a", "b"], {"value": "v_{}"}, fill=0.0
    )
    assert_rows(wide_df, [(1, 0.5, 1.5), (2, 2.5, 0.0)])
    unpivoted_df = reshape.unpivot_measures(
        wide_df, ["id"], {"v_a": "a", "v_b": "b"}, "value"
    )
    assert_rows(unpivoted_df, [*long_df.collect(), (2, "b", 0.0)])


def test_null_safe_join_matches_null_keys(table):
    left = table("key int", 1, None, 3)
    right = table("key int, note string", (None, "null"), (1, "one"))
    assert_rows(
        reshape.join_null_safe(left, right, ["key"], "left"),
        [(1, "one"), (None, "null"), (3, None)],
    )


def test_counts_include_nulls_and_empty_tables(table):
    df = table("key string", "a", "a", None)
    assert_rows(
        reshape.build_frequency_table(df, "key"), [("a", 2, 66.7), (None, 1, 33.3)]
    )
    counts = reshape.count_table_rows(
        {"some": df, "none": table("key string")}, null_cells=True
    )
    assert_rows(counts, [("some", 3, 1), ("none", 0, 0)])
