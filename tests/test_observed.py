"""Row and violation counts observed during a write must match a full scan without requiring one."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from reelgap.operators.quality import (
    Check,
    check_invariant,
    check_row_count,
    check_unique,
    in_range,
    run_checks,
)
from reelgap.plans.study import Study, Table
from reelgap.settings import DEFAULT_SETTINGS
from reelgap.sources import observed
from reelgap.sources.lake import GOLD, EmptyTableError, Lake, Layout
from tests.support import collect_sorted_rows

SCHEMA = "title_id string, platform string, n_votes int"
ROWS = [
    ("tt1", "imdb", 29),
    ("tt1", "imdb", 30),
    ("tt2", "tmdb", 45),
    ("tt3", "tmdb", None),
]


def vote_rules(rows, settings):
    min_votes_rule = check_invariant(
        rows, in_range("n_votes", settings.min_ratings, nullable=False)
    )
    return {"reliable": min_votes_rule, "seven": check_row_count(rows, exactly=7)}


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path))


@pytest.fixture
def votes(table):
    return Table(
        "votes",
        GOLD,
        lambda _: table(SCHEMA, *ROWS),
        layout=Layout(["platform"]),
        rules=vote_rules,
    )


def violations(lake, votes, settings=DEFAULT_SETTINGS, extra_rules=lambda rows: []):
    study = Study(lake)
    rules = [*vote_rules(study[votes], settings).values(), *extra_rules(study[votes])]
    checks = [Check(check_no, "", rule) for check_no, rule in enumerate(rules)]
    results_df = run_checks(checks, {study[votes]: study.measured(votes)})
    return [
        count for _, count in collect_sorted_rows(results_df, "check_no", "violations")
    ]


def test_observed_metrics_require_no_file_scan(lake, votes):
    Study(lake).store(votes)
    # Corrupt the data files so that any scan would fail.
    for file in Path(lake.root).rglob("*.parquet"):
        file.write_bytes(b"unreadable")
    assert violations(lake, votes) == [2, 3]
    assert lake.row_counts(GOLD) == {"gold/votes": 4}


def test_changed_thresholds_and_rules_requiring_shuffle_scan_the_table(lake, votes):
    Study(lake).store(votes)
    strict_settings = replace(DEFAULT_SETTINGS, min_ratings=50)
    assert violations(
        lake, votes, strict_settings, lambda rows: [check_unique(rows, ["title_id"])]
    ) == [4, 3, 1]


def test_upsert_invalidates_observed_metrics(lake, votes, table):
    Study(lake).store(votes)
    lake["gold/votes"].upsert(
        table(SCHEMA, ("tt4", "imdb", 1)), ["title_id", "platform"]
    )
    assert violations(lake, votes) == [3, 2]
    assert lake.row_counts(GOLD) == {"gold/votes": 5}
    assert lake["gold/votes"].measured(1)["row_count"] == 4


def test_empty_table_records_zero_rows_or_raises_if_disallowed(lake, votes, table):
    empty_votes = replace(
        votes,
        derive=lambda _: table(SCHEMA, *ROWS).distinct().filter(col("n_votes") < 0),
    )
    with pytest.raises(EmptyTableError):
        Study(lake).store(replace(empty_votes, allow_empty=False))
    Study(lake).store(empty_votes)
    assert lake["gold/votes"].measured()["row_count"] == 0
    assert violations(lake, votes) == [0, 7]


def test_range_partition_sampling_does_not_double_count_rows(lake, votes, configure):
    configure({"spark.sql.files.maxPartitionBytes": "1"})
    Study(lake).store(votes)
    assert lake["gold/votes"].measured()["row_count"] == 4


def test_observation_timeout_falls_back_to_scan(lake, votes, monkeypatch):
    monkeypatch.setattr(observed, "PATIENCE_SECONDS", 0)
    Study(lake).store(votes)
    assert lake["gold/votes"].measured() == {}
    assert violations(lake, votes) == [2, 3]
