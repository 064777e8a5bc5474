"""Adding a platform must not broadcast the title frame just because it is small on disk."""

from datetime import date

import pytest
from pyspark.sql.functions import col, format_string, lit

from reelgap.operators.skew import estimate_input_bytes
from reelgap.plans import platforms, silver
from reelgap.settings import Platform
from reelgap.sources.lake import Lake, StoredTable
from tests.test_broadcasts import BROADCAST_THRESHOLD_KEY, uses_broadcast_join


def test_ratings_join_title_frame_without_broadcast(
    spark, configure, tmp_path, monkeypatch
):
    lake = Lake(spark, str(tmp_path))
    broadcast_by_table = {}
    original_replace_partitions = StoredTable.replace_partitions
    links_df = spark.range(20_000).select(
        format_string("tt%07d", "id").alias("title_id"), col("id").alias("movie_id")
    )
    lake[silver.primary_links.full_name].replace(links_df)
    for table_def in (silver.population, silver.ratings_fact):
        lake[table_def.full_name].replace(links_df.select("title_id"))
    configure(
        {
            BROADCAST_THRESHOLD_KEY: str(
                estimate_input_bytes(lake[silver.primary_links.full_name].read())
            )
        }
    )

    def spy_replace_partitions(stored_table, rows, *args):
        broadcast_by_table[stored_table.name] = uses_broadcast_join(rows)
        original_replace_partitions(stored_table, rows, *args)

    def interrupt(*args):
        raise InterruptedError

    monkeypatch.setattr(StoredTable, "replace_partitions", spy_replace_partitions)
    monkeypatch.setattr(platforms, "update_stale_tables", interrupt)
    ratings_df = links_df.select("movie_id", lit(3).alias("rating"))
    with pytest.raises(InterruptedError):
        platforms.add_rating_platform(
            lake, Platform("newsite", 1.0, 5.0, date(2026, 10, 1)), ratings_df
        )
    assert broadcast_by_table[f"silver/{platforms.REJECTED_TABLE}"] is False
