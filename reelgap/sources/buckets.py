"""Register lake tables as catalog tables bucketed by title ID, so joins and aggregations on it avoid a shuffle.

Nearly every query joins a fact table to the title dimension. Bucketing incurs that shuffle once per table version. The
bucketed copy is stored in the lake next to the table, and later sessions re-register it without rewriting it.
"""

from collections.abc import Sequence
from uuid import uuid4

from reelgap.session import run_concurrently
from reelgap.sources.lake import GOLD, SILVER, CommitLog, Lake, StoredTable

BUCKET_KEY = "title_id"


def open_bucketed_views(
    lake: Lake, n_buckets: int, layers: Sequence[str] = (SILVER, GOLD)
) -> list[str]:
    """Register views like ``Lake.open_views``, but read tables that have a title ID from their bucketed copies.

    Each bucket is processed by one task, so size ``n_buckets`` for the largest table. Silver and gold tables have few
    rows per title, which limits bucket skew.
    """
    views = lake.open_views(layers)
    tables = {
        name: lake.table(layer, name)
        for layer in layers
        for name in lake.table_names(layer)
    }
    views_to_bucket = [
        name for name in views if BUCKET_KEY in lake.spark.table(name).columns
    ]
    bucketed_names = run_concurrently(
        lake.spark,
        lambda name: ensure_bucketed_table(tables[name], n_buckets),
        views_to_bucket,
    )
    for name, bucketed_name in zip(views_to_bucket, bucketed_names):
        lake.spark.table(bucketed_name).createOrReplaceTempView(name)
    return views


def ensure_bucketed_table(table: StoredTable, n_buckets: int) -> str:
    """Return the catalog name of a copy bucketed and sorted by title ID, writing it first if missing or stale."""
    spark = table.folder.spark
    folder = table.folder / "buckets"
    commit_log = CommitLog(folder / "commits")
    bucket_spec = {"of_version": table.version(), "n_buckets": n_buckets}
    commit = commit_log.latest()
    df = table.read(bucket_spec["of_version"])
    if commit is None or not bucket_spec.items() <= commit.items():
        name = f"by_title_{uuid4().hex}"
        writer = (
            df.repartition(n_buckets, BUCKET_KEY)
            .write.bucketBy(n_buckets, BUCKET_KEY)
            .sortBy(BUCKET_KEY)
        )
        writer.saveAsTable(
            name, "parquet", path=f"{folder.uri()}/{name}", compression="zstd"
        )
        commit = commit_log.add(bucket_spec | {"name": name}, after=commit)

    location = f"{folder.uri()}/{commit['name']}".replace("\\", "\\\\").replace(
        "'", "\\'"
    )
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {commit["name"]} ({df.schema.toDDL()}) USING parquet
        CLUSTERED BY ({BUCKET_KEY}) SORTED BY ({BUCKET_KEY}) INTO {n_buckets:d} BUCKETS LOCATION '{location}'"""
    )
    return commit["name"]
