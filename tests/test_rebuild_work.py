"""A rebuild must not rescan a table for results available from a single pass or from its write metrics."""

import pytest
from pyspark.sql.functions import raise_error

from reelgap.operators import demographics, reshape, skew
from reelgap.sources import observed
from reelgap.sources.scratch import materialize
from tests.support import assert_rows

CELLS_SCHEMA = """
    title_id string, age_code int, age_band string, user_gender string,
    n_ratings bigint, n_rated bigint, rating_tenths bigint"""


@pytest.fixture
def odd_cells(table):
    """Return edge-case cells: a duplicate, null age and gender, a null title ID, and a title with only null ratings."""
    duplicate_rows = [("a", 18, "18-24", "F", 1, 1, 50)] * 2
    null_rows = [
        ("a", None, None, None, 2, 2, 40),
        (None, 18, "18-24", "F", 1, 1, 10),
        ("b", 18, "18-24", "M", 3, 0, None),
    ]
    return materialize(table(CELLS_SCHEMA, *duplicate_rows, *null_rows))


@pytest.mark.parametrize(
    "operator", [demographics.age_band_deviation, demographics.age_gradient]
)
def test_age_effects_scan_input_once(table, odd_cells, operator):
    plan = operator(odd_cells)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Join" not in plan
    assert operator(table(CELLS_SCHEMA)).isEmpty()


def test_age_bands_are_aggregated_before_sorting_by_title(odd_cells):
    plan = (
        demographics.age_band_deviation(odd_cells)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.index("Sort") < plan.index("Exchange") < plan.index("HashAggregate")


def test_age_effects_include_duplicate_cells_and_exclude_null_titles(odd_cells):
    expected_bands = [
        ("a", 18, "18-24", 2, 5.0, 3.5, 1.5),
        ("a", None, None, 2, 2.0, 3.5, -1.5),
    ]
    assert_rows(
        demographics.age_band_deviation(odd_cells),
        [*expected_bands, ("b", 18, "18-24", 3, None, None, None)],
    )
    expected_gradient = [
        (18, "18-24", 5, 2, 5.0, 1.5, 1.5, None),
        (None, None, 2, 1, 2.0, -1.5, None, None),
    ]
    assert_rows(demographics.age_gradient(odd_cells), expected_gradient)


@pytest.mark.parametrize("is_lost", [False, True], ids=["observed", "observation lost"])
@pytest.mark.parametrize(
    "keys", [[], ["a", None], ["a", "b", None]], ids=["none", "few", "too many"]
)
def test_exception_keys_are_counted_during_write(table, monkeypatch, keys, is_lost):
    keys_df = materialize(table("key string", *keys, *keys)).distinct()
    monkeypatch.setattr(skew, "MAX_EXCEPTIONS", 2)
    if is_lost:
        monkeypatch.setattr(observed, "PATIENCE_SECONDS", 0)
    else:
        monkeypatch.setattr(
            type(keys_df), "count", lambda _: pytest.fail("The keys were read again")
        )
    exceptions_df = skew.exceptions(keys_df)
    if len(keys) > skew.MAX_EXCEPTIONS:
        assert exceptions_df is None
    else:
        assert_rows(exceptions_df, [(key,) for key in keys])


def test_table_with_known_row_count_is_scanned_only_for_null_counts(spark, table):
    unreadable_df = spark.range(5).filter(raise_error("scanned").isNull())
    values_df = table("key string", "a", "a", None)
    tables = {"full": unreadable_df, "empty": unreadable_df, "new": values_df}
    known_counts = {"full": 5, "empty": 0, "new": None}
    assert_rows(
        reshape.count_table_rows(tables, counted=known_counts),
        [("full", 5), ("empty", 0), ("new", 3)],
    )
    assert_rows(
        reshape.count_table_rows(
            {"new": values_df}, null_cells=True, counted={"new": 3}
        ),
        [("new", 3, 1)],
    )
