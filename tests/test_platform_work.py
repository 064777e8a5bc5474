"""Adding a platform must recompute only the affected data and produce the same tables as a full rebuild."""

from dataclasses import replace
from datetime import date

import pytest

from reelgap.operators import divergence, facts
from reelgap.plans import bronze, gold, platforms, silver
from reelgap.plans.study import Study
from reelgap.settings import IMDB, TMDB, Platform, Settings
from reelgap.sources.lake import BRONZE, LAYERS, Lake
from tests.support import assert_rows, collect_sorted_rows

SETTINGS = Settings(min_ratings=1)
NEW_PLATFORM = Platform("newsite", 1.0, 5.0, date(2026, 10, 1))
SCORED_TABLES = (gold.normalized_ratings, gold.pair_divergence)


@pytest.fixture
def lake(spark, table, tmp_path):
    """Build a lake with the title frame, a two-platform ratings fact table and the derived gold tables."""
    lake = Lake(spark, str(tmp_path))
    titles_df = table(
        "title_id string, mean double, votes int",
        ("a", 7.0, 50),
        ("b", 5.0, 60),
        ("c", 8.5, 70),
    )
    lake[silver.population.full_name].replace(titles_df)
    lake[silver.title_frame.full_name].replace(titles_df)
    lake[silver.primary_links.full_name].replace(
        table("title_id string, movie_id long", ("a", 1))
    )
    imdb_df, tmdb_df = (
        facts.build_fact_from_means(titles_df, platform, "mean", "votes")
        for platform in (IMDB, TMDB)
    )
    input_versions = {
        f"{BRONZE}/{name}": 0 for name in (bronze.ADDED_RATINGS, bronze.ADDED_PLATFORMS)
    }
    lake[silver.ratings_fact.full_name].replace(
        imdb_df.union(tmdb_df), platforms.FACT_LAYOUT, input_versions
    )
    return Study(lake, settings=SETTINGS).store(*SCORED_TABLES).lake


@pytest.fixture
def add(lake, table, monkeypatch):
    """Provide a helper that adds duplicate, null, off-scale and unmatched ratings and returns the rejection counts."""
    rows = [
        ("a", 2.0),
        ("a", 2.0),
        ("b", 5.0),
        ("c", 4.0),
        ("c", 9.0),
        ("c", None),
        (None, 3.0),
        ("d", 3.0),
    ]
    # Skip the integrity checks because this lake is too incomplete to pass them.
    monkeypatch.setattr(platforms, "check_lake", lambda *args, **kwargs: None)

    def add_platform(platform: Platform = NEW_PLATFORM) -> tuple[int, int]:
        result = platforms.add_rating_platform(
            lake, platform, table("title_id string, rating double", *rows), SETTINGS
        )
        return result.n_off_scale, result.n_without_title

    return add_platform


def assert_gold_matches_recomputation(lake: Lake) -> None:
    study = Study(lake, settings=SETTINGS)
    for table_def in SCORED_TABLES:
        expected_df = table_def.derive(study)
        assert study[table_def].dtypes == expected_df.dtypes
        assert_rows(study[table_def], expected_df.collect())


def test_adding_platform_is_incremental_and_idempotent(lake, add, monkeypatch):
    scored_pairs = []
    original_pair_divergence = divergence.pair_divergence

    def spy_pair_divergence(pairs):
        scored_pairs.append(set(collect_sorted_rows(pairs, *divergence.PAIR_KEY)))
        return original_pair_divergence(pairs)

    monkeypatch.setattr(divergence, "pair_divergence", spy_pair_divergence)
    assert add() == (2, 2)
    versions = lake.versions(*LAYERS)
    assert add() == (2, 2)
    assert lake.versions(*LAYERS) == versions

    assert add(replace(NEW_PLATFORM, scale_max=4.0)) == (3, 2)
    assert scored_pairs == [{("imdb", "newsite"), ("newsite", "tmdb")}] * 2
    assert_gold_matches_recomputation(lake)
    assert ("newsite", 2) in collect_sorted_rows(
        lake["reports/platform_summary"].read(), "platform", "n_titles"
    )


def test_already_stale_gold_tables_are_recomputed_for_all_platforms(lake, add):
    fact_table = lake[silver.ratings_fact.full_name]
    imdb_subset_df = fact_table.read().filter("platform = 'imdb' AND title_id != 'a'")
    fact_table.replace_partitions(imdb_subset_df, [("imdb",)], platforms.FACT_LAYOUT)
    add()
    assert_gold_matches_recomputation(lake)


def test_re_added_platforms_are_revalidated_against_updated_title_frame(
    lake, add, table
):
    new_platforms = (NEW_PLATFORM, replace(NEW_PLATFORM, name="othersite"))
    assert [add(platform) for platform in new_platforms] == [(2, 2)] * 2
    lake[silver.population.full_name].replace(table("title_id string", *"abcd"))
    assert [add(platform) for platform in new_platforms] == [(2, 1)] * 2
