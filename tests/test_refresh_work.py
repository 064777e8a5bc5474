"""Tests that a gold refresh avoids redundant recomputation."""

import pytest
from pyspark.sql.functions import col

from reelgap.operators import reconciliation
from reelgap.plans import freshness, gold, silver
from reelgap.plans.study import Study
from reelgap.sources.lake import Lake
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("rewrites_fact", [False, True])
def test_gold_is_recomputed_once_per_fact_version(
    spark, table, tmp_path, monkeypatch, rewrites_fact
):
    lake, calls = Lake(spark, str(tmp_path)), []
    rows = [
        (f"tt{n}", platform, float(n), 1000)
        for n in range(4)
        for platform in ("imdb", "tmdb")
    ]
    fact_table = lake[silver.ratings_fact.full_name]
    fact_table.replace(
        table("title_id string, platform string, rating double, n_votes bigint", *rows)
    )
    Study(lake).store(gold.normalized_ratings, gold.pair_divergence)
    fact_table.replace(fact_table.read().filter(col("title_id") != "tt0"))
    original_divergence = reconciliation.implied_divergence
    original_update = freshness.update_stale_tables

    def spy_implied_divergence(*args):
        calls.append(args)
        return original_divergence(*args)

    def update_with_optional_rewrite(*args):
        if rewrites_fact:
            fact_table.replace(fact_table.read().filter(col("title_id") != "tt1"))
        return original_update(*args)

    monkeypatch.setattr(reconciliation, "implied_divergence", spy_implied_divergence)
    monkeypatch.setattr(freshness, "update_stale_tables", update_with_optional_rewrite)
    report = collect_sorted_rows(
        freshness.refresh_gold(lake), "phase", "n_matched", "is_current"
    )
    assert set(report) == {("before", 3, False), ("after", 3 - rewrites_fact, True)}
    assert len(calls) == 1 + rewrites_fact
