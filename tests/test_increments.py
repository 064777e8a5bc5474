"""Incremental merges and retractions must match a full rebuild, in any order and after any interruption."""

from dataclasses import replace
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest

from reelgap.plans import bronze, gold, silver
from reelgap.plans.increments import merge_rating_increment, retract_ratings
from reelgap.plans.study import Study
from reelgap.sources.lake import SILVER, Lake, StoredTable
from reelgap.sources.schemas import TABLES
from tests.support import assert_rows, collect_sorted_rows

FACT = replace(
    silver.ratings_fact,
    derive=lambda study: study[silver.imdb_fact].unionByName(study[silver.ml32_fact]),
)
IMDB_ROWS = [(f"tt{i}", "imdb", 7.0, 9000) for i in (1, 2, 3)]


@pytest.fixture
def ratings(table):
    def build_ratings(*rows):
        year_start = {
            year: int(datetime(year, 1, 1, tzinfo=UTC).timestamp()) for *_, year in rows
        }
        return table(
            TABLES["ml32_ratings"],
            *[(*key, Decimal(rating), year_start[year]) for *key, rating, year in rows],
        )

    return build_ratings


def ingest_ml32_ratings(lake: Lake, ratings) -> None:
    Study(lake, SimpleNamespace(table=lambda _: ratings)).store(bronze.ml32_ratings)


@pytest.fixture
def lake(spark, table, ratings, tmp_path):
    """Build a lake with three titles.

    User 1 rated the first in two different years and is the only rater of the second. The third is unrated.
    """
    lake = Lake(spark, str(tmp_path))
    initial_load = ratings(
        (1, 1, "1.0", 2001),
        (1, 1, "1.0", 2001),
        (1, 1, "2.0", 2002),
        (2, 1, "4.0", 2002),
    )
    ingest_ml32_ratings(
        lake, initial_load.union(ratings((3, 1, "2.0", 2001), (1, 2, "3.0", 2003)))
    )
    population = table(
        "title_id string, platform string, average_rating double, num_votes int",
        *IMDB_ROWS,
    )
    lake.table(SILVER, "population").replace(population)
    links = table(
        "title_id string, movie_id bigint", ("tt1", 1), ("tt2", 2), ("tt3", 3)
    )
    lake.table(SILVER, "primary_links").replace(links)
    Study(lake).store(bronze.ratings_by_year, FACT, gold.rating_drift)
    return lake


def assert_ml32_rows(lake: Lake, expected: dict[str, tuple]) -> None:
    fact = (
        lake.table(SILVER, FACT.name)
        .read()
        .select("title_id", "platform", "rating", "n_votes")
    )
    assert_rows(
        fact,
        IMDB_ROWS + [(title, "ml32", *values) for title, values in expected.items()],
    )


def test_merge_is_idempotent_survives_fact_rebuild_and_leaves_gold_stale(lake, ratings):
    increment = ratings(
        (4, 1, "5.0", 2002),
        (4, 3, "0.5", 2020),
        (4, 3, "0.5", 2020),
        (4, 99, "1.0", 2020),
    )
    assert lake.stale_tables("gold") == []
    assert [
        merge_rating_increment(Study(lake), "monday", increment) for _ in range(2)
    ] == [True, False]
    assert lake.stale_tables("gold") == ["rating_drift"]
    merged = collect_sorted_rows(lake.table(SILVER, FACT.name).read())

    Study(lake).store(FACT)
    assert not merge_rating_increment(Study(lake), "monday", increment)
    assert collect_sorted_rows(lake.table(SILVER, FACT.name).read()) == merged
    assert_ml32_rows(lake, {"tt1": (2.5, 6), "tt2": (3.0, 1), "tt3": (0.5, 2)})


def test_retractions_are_idempotent_and_persist_across_merges_and_rebuilds(
    lake, table, ratings
):
    by_year = (1, "delivery", 2, 2001)
    by_user = (2, "user", 1, 2002)
    no_ops = [(3, "export", 2, None), (4, "user", None, 2002)]
    batches = [[by_year], [by_user, by_user], [by_year, by_user, *no_ops]]
    assert [
        retract_ratings(Study(lake), table(TABLES["rating_retractions"], *batch))
        for batch in batches
    ] == [1, 1, 0]
    assert_ml32_rows(lake, {"tt1": (4.0, 1)})

    merge_rating_increment(
        Study(lake),
        "late",
        ratings((1, 2, "5.0", 2020), (5, 2, "5.0", 2001), (5, 1, "3.0", 2020)),
    )
    assert_ml32_rows(lake, {"tt1": (3.5, 2)})
    Study(lake).store(bronze.ratings_by_year, FACT)
    assert_ml32_rows(lake, {"tt1": (3.5, 2)})


@pytest.mark.parametrize("failing", ["bronze/ratings_by_year", "silver/ratings_fact"])
def test_next_job_completes_interrupted_merge(
    lake, table, ratings, monkeypatch, failing
):
    def write_or_fail(stored_table, *args, original_write=StoredTable._write):
        if stored_table.name == failing:
            raise ConnectionError
        return original_write(stored_table, *args)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(StoredTable, "_write", write_or_fail)
        merge_rating_increment(
            Study(lake), "monday", ratings((1, 3, "1.0", 2020), (2, 3, "4.5", 2020))
        )
    assert_ml32_rows(lake, {"tt1": (2.0, 5), "tt2": (3.0, 1)})
    retract_ratings(
        Study(lake), table(TABLES["rating_retractions"], (1, "user", 1, None))
    )
    assert_ml32_rows(lake, {"tt1": (3.0, 2), "tt3": (4.5, 1)})


def test_merge_and_year_retraction_access_only_affected_partitions(
    lake, table, ratings
):
    raw, yearly, fact = (
        lake[spec.full_name]
        for spec in (bronze.ml32_ratings, bronze.ratings_by_year, FACT)
    )
    unaffected_dirs = [
        *raw.partitions().values(),
        yearly.partitions()[("2003",)],
        fact.partitions()[("imdb",)],
    ]
    contents = {
        file: file.read_bytes()
        for folder in unaffected_dirs
        for file in Path(folder).glob("*.parquet")
    }
    # Temporarily corrupt the files so that the jobs fail if they read them.
    for file in contents:
        file.write_bytes(b"no parquet")
    merge_rating_increment(
        Study(lake), "week 1/2", ratings((4, 1, "3.0", 2002), (4, 3, "0.5", 2020))
    )
    retract_ratings(
        Study(lake), table(TABLES["rating_retractions"], (1, "delivery", None, 2001))
    )
    for file, content in contents.items():
        file.write_bytes(content)

    assert set(unaffected_dirs) <= {
        folder
        for stored in (raw, yearly, fact)
        for folder in stored.partitions().values()
    }
    assert sorted(yearly.partitions()) == [("2002",), ("2003",), ("2020",)]
    assert_ml32_rows(lake, {"tt1": (3.0, 3), "tt2": (3.0, 1), "tt3": (0.5, 1)})


def test_increment_applies_on_top_of_latest_full_load(lake, ratings):
    ingest_ml32_ratings(lake, ratings((7, 2, "1.0", 2003)))
    merge_rating_increment(Study(lake), "monday", ratings((8, 2, "2.0", 2020)))
    assert_ml32_rows(lake, {"tt2": (1.5, 2)})
    with pytest.raises(ValueError, match="cannot be named"):
        merge_rating_increment(Study(lake), bronze.DOWNLOAD, ratings())
