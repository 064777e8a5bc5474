"""Changing the sampling frame must not trigger another join over the panel's raw ratings."""

from datetime import date

import pytest

from reelgap.operators import demographics
from reelgap.plans import bronze, silver
from reelgap.plans.freshness import update_stale_tables
from reelgap.plans.study import Study
from reelgap.settings import DEFAULT_SETTINGS
from reelgap.sources.lake import Lake
from tests.support import assert_rows, collect_sorted_rows


@pytest.fixture
def lake(spark, table, tmp_path):
    """Build a lake with duplicate, null and unmatched panel records, and two of three titles in the sampling frame."""
    lake = Lake(spark, str(tmp_path))
    ratings = [(1, 7, 5), (1, 7, 5), (2, 7, 3), (3, 7, 1), (1, 8, 4), (2, 9, 2)]
    ratings += [(None, 7, 2), (1, None, 3), (1, 9, None)]
    users = [(1, 18, "F"), (2, None, None), (2, None, None), (None, 25, "M")]
    lake[bronze.ml1_ratings.full_name].replace(
        table("user_id long, movie_id long, rating int", *ratings)
    )
    lake[bronze.ml1_users.full_name].replace(
        table("user_id long, age_code int, gender string", *users)
    )
    lake[silver.primary_links.full_name].replace(
        table("title_id string, movie_id long", ("a", 7), ("b", 8), ("c", 9))
    )
    lake[silver.population.full_name].replace(table("title_id string", "a", "b"))
    return lake


def build_demographic_fact_from_raw(study: Study):
    inputs = study.get(bronze.ml1_ratings, bronze.ml1_users, silver.movie_titles)
    return demographics.demographic_fact(*inputs, study.settings.panel)


@pytest.mark.parametrize(
    "frame", [["a", "a", "c", "d", None], []], ids=["odd frame", "empty frame"]
)
def test_frame_change_rebuilds_demographic_fact_without_scanning_raw_ratings(
    lake, table, tmp_path, frame
):
    Study(lake).store(silver.panel_totals, silver.demographic_fact)
    lake[silver.population.full_name].replace(table("title_id string", *frame))
    settings = DEFAULT_SETTINGS.with_collection_dates({"ml1": date(2003, 1, 31)})
    expected_df = build_demographic_fact_from_raw(Study(lake, settings=settings))
    expected_rows = expected_df.collect()
    # Deliberately corrupt the bronze files with placeholder text so that any scan fails.
    for file in (tmp_path / "bronze").rglob("*.parquet"):
        file.write_bytes(b"unreadable")

    assert update_stale_tables(lake, settings) == ["demographic_fact"]
    actual_df = Study(lake)[silver.demographic_fact]
    assert actual_df.dtypes == expected_df.dtypes
    assert_rows(actual_df, expected_rows)


def test_missing_or_stale_panel_totals_are_computed_first(lake, table):
    study = Study(lake)
    lake[silver.demographic_fact.full_name].replace(
        build_demographic_fact_from_raw(study), inputs=study.inputs
    )
    for rating in (1, 2):
        lake[bronze.ml1_ratings.full_name].replace(
            table("user_id long, movie_id long, rating int", (1, 8, rating))
        )
        assert sorted(update_stale_tables(lake)) == ["demographic_fact", "panel_totals"]
        assert collect_sorted_rows(
            Study(lake)[silver.demographic_fact], "title_id", "mean_rating"
        ) == [("b", rating)]
