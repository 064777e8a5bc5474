"""Tests for how a study resolves, reuses and persists its tables."""

import logging
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelgap.plans import gold
from reelgap.plans.study import AdHocStudy, Study, create_ad_hoc_study, table
from reelgap.queries.registry import build_expected_sql
from reelgap.settings import Settings
from reelgap.sources.lake import GOLD, REPORTS, SILVER, Lake, MissingTableError
from tests.support import assert_matches_sql, assert_rows, data_dir


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path))


@table(SILVER)
def numbers(study):
    return study.spark.range(40)


@table(GOLD)
def total(study):
    return study[numbers].agg(F.sum("id").alias("total"))


@table(REPORTS)
def listing(study):
    return study[numbers]


def test_stage_reads_stored_dependencies_without_deriving_them(spark, lake):
    with pytest.raises(MissingTableError):
        Study(lake).store(total)
    lake.table(SILVER, "numbers").replace(spark.range(3))
    assert_rows(Study(lake).store(total)[total], [(3,)])


def test_ad_hoc_study_derives_dependencies_and_stores_only_requested_tables(lake):
    assert_rows(AdHocStudy(lake).store(total)[total], [(780,)])
    assert (lake.table_names(SILVER), lake.table_names(GOLD)) == ([], ["total"])


def test_failed_table_is_not_retried_and_blocks_downstream_tables(lake):
    attempts = Counter()

    @table(SILVER)
    def broken(study):
        attempts["broken"] += 1
        raise ConnectionError

    downstream_tables = [
        table(GOLD, name=name)(lambda study: study[broken])
        for name in ("first", "second")
    ]
    with pytest.raises(ConnectionError):
        Study(lake).store(*downstream_tables, broken)
    assert (attempts["broken"], lake.table_names(GOLD)) == (1, [])


def test_reports_are_truncated_in_logs_and_stored_in_full(lake, caplog):
    with caplog.at_level(logging.INFO, "reelgap"):
        study = Study(lake).store(listing, numbers)
    assert "listing" in caplog.text and "more rows" in caplog.text
    assert study[listing].count() == 40


def test_settings_propagate_to_tables(spark):
    input_dir = data_dir("sf0.001")
    study = create_ad_hoc_study(
        spark, input_dir, Settings(years=(1990, 2009), min_votes=100, min_ratings=5)
    )
    sql = (
        build_expected_sql("normalize_ratings")
        .replace(">= 5000", ">= 100")
        .replace("1930 AND 2023", "1990 AND 2009")
    )
    assert (
        assert_matches_sql(
            study[gold.normalized_ratings], sql.replace(">= 30", ">= 5"), input_dir
        )
        > 0
    )
