"""Detect title-level changes between two snapshots of the study."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

TRACKED_COLUMNS = ("quartile", "slug", "tmdb_id", "gap")


def build_title_state(
    titles: DataFrame, bridge: DataFrame, pair_divergence: DataFrame
) -> DataFrame:
    """Return each frame title's popularity quartile, slug, catalogue id and gap (if any) for one platform pair."""
    gaps = pair_divergence.select("title_id", col("gap_z").alias("gap"))
    return (
        titles.join(bridge, "title_id", "left")
        .join(gaps, "title_id", "left")
        .select("title_id", *TRACKED_COLUMNS)
    )


def classify_title_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return every title in either snapshot with its before and after values and the first matching ``change`` type.

    A title ``entered`` or ``left`` the frame, was ``relinked`` to another slug or catalogue id, ``moved`` to another
    quartile, or was ``kept``. The gap depends on every other title, so it is reported but does not count as a change.
    """
    old, new = (
        df.select("title_id", struct(*TRACKED_COLUMNS).alias(side))
        for side, df in (("before", before), ("after", after))
    )

    def has_changed(column: str) -> Column:
        return ~col("before")[column].eqNullSafe(col("after")[column])

    change_type = (
        when(col("before").isNull(), "entered")
        .when(col("after").isNull(), "left")
        .when(has_changed("slug") | has_changed("tmdb_id"), "relinked")
        .when(has_changed("quartile"), "moved")
        .otherwise("kept")
    )
    value_columns = [
        col(side)[column].alias(f"{column}_{side}")
        for column in TRACKED_COLUMNS
        for side in ("before", "after")
    ]
    return old.join(new, "title_id", "full").select(
        "title_id", change_type.alias("change"), *value_columns
    )
