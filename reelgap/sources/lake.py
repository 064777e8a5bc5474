"""Versioned Parquet tables, organized in layers, that can be updated while being read, even by the writing job.

Overwriting a Parquet folder deletes it first, and renames are not atomic on an object store. Each write therefore goes
to a new folder, followed by a small numbered commit file that records which folder holds each partition::

    <lake>/silver/ratings_fact/data-<id>/platform=imdb/part-*.parquet
    <lake>/silver/ratings_fact/data-<later id>/platform=ml32/part-*.parquet
    <lake>/silver/ratings_fact/commits/00000002.json

A table consists of exactly the rows in those folders. If a job fails before committing, the previous version stays
current, and this module never deletes data. A commit also records lineage (the versions of its input tables)
and any metrics collected during the write.
"""

from collections.abc import Collection, Mapping, Sequence
from functools import cache
from typing import NamedTuple
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64
from pyspark.sql.types import StructType

from reelgap.operators.reshape import join_null_safe, count_table_rows
from reelgap.operators.skew import PARQUET_EXPANSION_FACTOR, estimate_input_bytes
from reelgap.sources.folders import Folder, escape_glob
from reelgap.sources.observed import WriteMetrics
from reelgap.sources.scratch import materialized

BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"
REPORTS = "reports"
LAYERS = (BRONZE, SILVER, GOLD, REPORTS)
ROW_COUNT = "row_count"
# Skip the pre-write shuffle if files would average at least MIN_FILE_ROWS and no task sorts more than MAX_TASK_ROWS.
MIN_FILE_ROWS, MAX_TASK_ROWS = 500, 500_000

# Spark's placeholder for a null value in a partition folder name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Partition column values as strings. An unpartitioned table has the single partition ``()``.
type Partition = tuple[str | None, ...]


class Layout(NamedTuple):
    """The partition columns of a table, which must not contain empty strings.

    Rows are repartitioned by these columns into evenly sized tasks before a write, unless already ``grouped``.
    """

    columns: Sequence[str] = ()
    grouped: bool = False


class MissingTableError(LookupError):
    """Raised when a requested table has not been written yet."""


class EmptyTableError(ValueError):
    """Raised when a write produces no rows for a table that must not be empty."""


class CommitLog:
    """A folder of versioned JSON commits, in which the highest version is the current one."""

    def __init__(self, folder: Folder):
        self._folder = folder

    def latest(self) -> dict | None:
        version = self.latest_version()
        return self.get(version) if version else None

    def latest_version(self) -> int:
        names = self._folder.names()
        return int(names[-1].removesuffix(".json")) if names else 0

    def get(self, version: int) -> dict:
        return self._folder.read_json(f"{version:08d}.json")

    def add(self, document: dict, after: dict | None) -> dict:
        """Append the commit that follows ``after``. Fails if a concurrent writer has already committed that version."""
        commit = {**document, "version": after["version"] + 1 if after else 1}
        self._folder.add_json(f"{commit['version']:08d}.json", commit)
        return commit


class StoredTable:
    """A versioned lake table. Supports a single writer and any number of concurrent readers."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self.name = "/".join(folder.path.split("/")[-2:])
        self._commits = CommitLog(folder / "commits")

    def version(self) -> int:
        """Return the current version, which is the number of commits so far."""
        return self._commits.latest_version()

    def exists(self) -> bool:
        return self.version() > 0

    def inputs(self, version: int | None = None) -> dict[str, int]:
        """Return the version of each upstream ``layer/table`` that the rows were computed from."""
        return self._commit(version)["inputs"]

    def measured(self, version: int | None = None) -> dict[str, int]:
        """Return the metrics collected while writing a version. Empty if only some partitions were rewritten."""
        return self._commit(version).get("measured", {})

    def partitions(self, version: int | None = None) -> dict[Partition, str]:
        """Return the folder path of each partition."""
        return {
            _parse_partition_values(name): f"{self.folder.path}/{name}"
            for name in self._commit(version)["folders"]
        }

    def read(
        self,
        version: int | None = None,
        partitions: Collection[Partition] | None = None,
    ) -> DataFrame:
        """Read a snapshot of a version, by default the current one. Later writes do not affect the DataFrame.

        Filters still benefit from partition pruning; passing ``partitions`` also skips file listing for all others.
        """
        return self._scan(self._commit(version), partitions)

    def path(self) -> str:
        """Return a single folder in which any Parquet reader finds exactly the current rows, with all columns.

        A partitioned table can span several data folders, so it is copied to a flat folder, once per version.
        """
        commit = self._commit()
        if not Layout(*commit["layout"]).columns:
            return f"{self.folder.path}/{commit['folders'][0]}"
        flat_table = StoredTable(self.folder / "flat")
        source_version = {self.name: commit["version"]}
        if not flat_table.exists() or flat_table.inputs() != source_version:
            flat_table.replace(self._scan(commit), inputs=source_version)
        return flat_table.path()

    def replace(
        self,
        rows: DataFrame,
        layout: Layout = Layout(),
        inputs: Mapping[str, int] | None = None,
        allow_empty: bool = True,
        measures: Mapping[str, Column] | None = None,
        arranged: bool = False,
        sole_partition: Partition | None = None,
    ) -> int:
        """Overwrite the table with ``rows`` and return the new version.

        ``rows`` may derive from this table, in which case they inherit its inputs. If ``measures`` are given,
        those aggregates and the row count are collected during the write and exposed through ``measured``.
        Set ``arranged`` to skip repartitioning for this write only. If all rows belong to one partition, pass it
        as ``sole_partition`` to write directly to its folder and avoid the sort of a partitioned write.
        """
        previous = self._commits.latest()
        inputs = dict(inputs or {})
        if own_version := inputs.pop(self.name, None):
            inputs = self.inputs(own_version) | inputs
        metrics = WriteMetrics(
            {} if measures is None else {ROW_COUNT: F.count("*"), **measures}
        )
        folders = self._write(
            rows,
            layout._replace(grouped=True) if arranged else layout,
            metrics,
            sole_partition,
        )
        commit = {
            "schema": rows.schema.jsonValue(),
            "layout": layout,
            "folders": folders,
            "inputs": inputs,
        }
        commit["measured"] = metrics.read()
        if (
            not allow_empty
            and not commit["measured"].get(ROW_COUNT)
            and self._scan(commit).isEmpty()
        ):
            raise EmptyTableError(
                f"No rows for {self.folder.path}; it is left as it was"
            )
        return self._commits.add(commit, after=previous)["version"]

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Collection[Partition],
        layout: Layout,
        inputs: Mapping[str, int] | None = None,
    ) -> None:
        """Atomically overwrite the given partitions with ``rows``, leaving the files of other partitions untouched."""
        if not self.exists():
            self.replace(rows, layout, inputs)
            return
        previous = self._commit()
        if list(layout.columns) != Layout(*previous["layout"]).columns:
            raise ValueError(
                f"{self.name} is not partitioned by {', '.join(layout.columns)}"
            )
        self._swap(previous, partitions, rows, inputs)

    def upsert(
        self,
        changes: DataFrame,
        key: Sequence[str],
        layout: Layout = Layout(),
        keep: Column | None = None,
        inputs: Mapping[str, int] | None = None,
    ) -> None:
        """Upsert ``changes``, which must be unique on ``key``. A change that fails ``keep`` deletes its key.

        Only the affected partitions are rewritten. ``layout`` applies only if the table does not exist yet.
        """
        keep = lit(True) if keep is None else keep
        with materialized(changes, "upsert") as changes:
            if not self.exists():
                self.replace(changes.filter(keep), layout, inputs)
                return
            previous = self._commit()
            columns = Layout(*previous["layout"]).columns
            keys_df, partitions_df = changes.select(*key), changes.select(*columns)
            if not set(columns) <= set(key):
                partitions_df = partitions_df.union(
                    join_null_safe(
                        self._scan(previous), keys_df, key, "left_semi"
                    ).select(*columns)
                )
            partition_counts = (
                partitions_df.groupBy(*[col(name).cast("string") for name in columns])
                .count()
                .collect()
            )
            affected_partitions = {
                tuple(values) for *values, n_rows in partition_counts if n_rows
            }
            unchanged_df = join_null_safe(
                self._scan(previous, affected_partitions), keys_df, key, "left_anti"
            )
            self._swap(
                previous,
                affected_partitions,
                changes.filter(keep).unionByName(unchanged_df),
                inputs,
            )

    def unused_folders(self) -> list[str]:
        """List the data folders that the current version does not reference, for a retention job to expire."""
        used = (self._commits.latest() or {}).get("folders", [])
        unused = []
        for data_folder in self.folder.matching("data-*"):
            referenced = [name for name in used if name.split("/")[0] == data_folder]
            existing = (
                self.folder.matching(data_folder + "/*=*" * referenced[0].count("/"))
                if referenced
                else [data_folder]
            )
            unused += [
                f"{self.folder.path}/{name}"
                for name in existing
                if name not in referenced
            ]
        flat_table = StoredTable(self.folder / "flat")
        return unused + (flat_table.unused_folders() if flat_table.exists() else [])

    def _commit(self, version: int | None = None) -> dict:
        version = version or self.version()
        if not version:
            raise MissingTableError(f"{self.folder.path} has not been built")
        return self._commits.get(version)

    def _swap(
        self,
        previous: dict,
        partitions: Collection[Partition],
        rows: DataFrame,
        inputs: Mapping[str, int] | None,
    ) -> None:
        typed_df = rows.select(
            [
                col(field.name).cast(field.dataType)
                for field in _get_commit_schema(previous)
            ]
        )
        new_folders = (
            self._write(typed_df, Layout(*previous["layout"])) if partitions else []
        )
        if unexpected_folders := [
            name
            for name in new_folders
            if _parse_partition_values(name) not in partitions
        ]:
            raise ValueError(
                f"Rows for {self.name} lie outside the partitions to replace: {', '.join(unexpected_folders)}"
            )
        retained_folders = [
            name
            for name in previous["folders"]
            if _parse_partition_values(name) not in partitions
        ]
        commit = previous | {
            "folders": retained_folders + new_folders,
            "inputs": previous["inputs"] | dict(inputs or {}),
        }
        if commit != previous:
            self._commits.add(commit | {"measured": {}}, after=previous)

    def _write(
        self,
        rows: DataFrame,
        layout: Layout,
        metrics: WriteMetrics | None = None,
        sole_partition: Partition | None = None,
    ) -> list[str]:
        """Write ``rows`` to a new data folder and return the partition folders written."""
        name = f"data-{uuid4().hex}"
        if layout.columns and not layout.grouped:
            rows = _rebalance(rows, layout.columns)
        if metrics:
            rows = metrics.attach(rows)
        path = f"{self.folder.path}/{name}"
        if sole_partition:
            segments = [
                f"{column}={quote(value, safe='')}"
                for column, value in zip(layout.columns, sole_partition)
            ]
            rows.drop(*layout.columns).write.parquet(
                "/".join([path, *segments]), compression="zstd"
            )
        else:
            rows.write.partitionBy(*layout.columns).parquet(path, compression="zstd")
        return (
            self.folder.matching(name + "/*=*" * len(layout.columns))
            if layout.columns
            else [name]
        )

    def _scan(
        self, commit: dict, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        schema = _get_commit_schema(commit)
        names = [
            name
            for name in commit["folders"]
            if partitions is None or _parse_partition_values(name) in partitions
        ]
        paths = [escape_glob(f"{self.folder.path}/{name}") for name in names]
        reader = self.folder.spark.read.schema(schema)
        if not Layout(*commit["layout"]).columns:
            return reader.parquet(*paths)
        # These options let a single scan read partitions from the data folders of several writes.
        df = reader.options(
            basePath=self.folder.path, ignoreInvalidPartitionPaths=True
        ).parquet(*paths)
        return df.select(*schema.names)


def _rebalance(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Repartition by ``columns`` to avoid small files, splitting any partition that is too large for one task.

    Each task sorts the rows it writes, so the limit applies to their in-memory size rather than their size on disk.
    A rebalance hint would only split partitions under adaptive query execution, which is disabled in streaming.
    """
    spark = rows.sparkSession
    if (
        estimate_input_bytes(rows) * PARQUET_EXPANSION_FACTOR
        <= spark._jconf.filesMaxPartitionBytes()
    ):
        return rows.repartition(spark.sparkContext.defaultParallelism, *columns)
    return rows.repartitionByRange(*columns, xxhash64(*rows.columns))


def rebalance_if_needed(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Repartition materialized rows for a partitioned write only if it would have small files or oversized tasks."""
    file_stats_df = rows.groupBy(spark_partition_id().alias("_task"), *columns).count()
    task_stats_df = file_stats_df.groupBy("_task").agg(
        F.sum("count").alias("n_rows"), F.count("*").alias("n_files")
    )
    is_balanced = (F.sum("n_rows") >= MIN_FILE_ROWS * F.sum("n_files")) & (
        F.max("n_rows") <= MAX_TASK_ROWS
    )
    return (
        rows if task_stats_df.agg(is_balanced).first()[0] else _rebalance(rows, columns)
    )


def _get_commit_schema(commit: dict) -> StructType:
    return StructType.fromJson(commit["schema"]).toNullable()


def _parse_partition_values(folder: str) -> Partition:
    values = [segment.partition("=")[2] for segment in folder.split("/")[1:]]
    return tuple(
        None if value == _NULL_PARTITION else unquote(value) for value in values
    )


def get_changed_partitions(
    base: Mapping[Partition, str], other: Mapping[Partition, str]
) -> set[Partition]:
    """Return the partitions that were added, removed or rewritten between two versions of a table."""
    return {partition for partition, _ in base.items() ^ other.items()}


class Lake:
    """A data lake whose tables are organized in layers: typed sources, business rules, aggregates and reports."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def table(self, layer: str, name: str) -> StoredTable:
        return self[f"{layer}/{name}"]

    def __getitem__(self, full_name: str) -> StoredTable:
        return StoredTable(Folder(self.spark, f"{self.root}/{full_name}"))

    def table_names(self, layer: str) -> list[str]:
        return [
            full_name.removeprefix(f"{layer}/") for full_name in self.versions(layer)
        ]

    def versions(self, *layers: str) -> dict[str, int]:
        """Return the current version of every ``layer/table`` in the given layers."""
        names = [
            f"{layer}/{name}"
            for layer in layers
            for name in Folder(self.spark, f"{self.root}/{layer}").names()
        ]
        return {name: version for name in names if (version := self[name].version())}

    def row_counts(self, *layers: str) -> dict[str, int]:
        """Return the row count of every ``layer/table`` in the layers, scanning only those with no recorded count."""
        versions = self.versions(*layers)
        counts = {
            name: self[name].measured(version).get(ROW_COUNT)
            for name, version in versions.items()
        }
        uncounted = {
            name: self[name].read(versions[name])
            for name, count in counts.items()
            if count is None
        }
        return (
            counts | dict(count_table_rows(uncounted).collect())
            if uncounted
            else counts
        )

    def why_stale(self, versions: Mapping[str, int]) -> dict[str, list[str]]:
        """Return, for each stale table in ``versions``, a dependency chain that ends at a changed table.

        The full lineage graph is traversed: gold can match the fact table and still be stale if a merge
        updated bronze and stopped before updating the fact table.
        """
        get_current_version = cache(lambda name: self[name].version())
        chains: dict[str, list[str]] = {}

        def find_stale_chain(name: str, version: int) -> list[str]:
            if version != get_current_version(name):
                return [name]
            if version and name not in chains:
                chains[name] = []
                upstream_chains = [
                    chain
                    for source in self[name].inputs(version).items()
                    if (chain := find_stale_chain(*source))
                ]
                chains[name] = (
                    [name, *min(upstream_chains, key=len)] if upstream_chains else []
                )
            return chains.get(name, [])

        return {
            name: chain
            for name, version in versions.items()
            if (chain := find_stale_chain(name, version))
        }

    def stale_tables(self, layer: str) -> list[str]:
        """List the tables in a layer whose direct or transitive inputs have changed since they were built."""
        return [
            full_name.removeprefix(f"{layer}/")
            for full_name in self.why_stale(self.versions(layer))
        ]

    def open_views(self, layers: Sequence[str] = (SILVER, GOLD)) -> list[str]:
        """Register each table in the given layers as a temporary view of the same name, and return the view names."""
        views = {name: layer for layer in layers for name in self.table_names(layer)}
        for name, layer in views.items():
            self.table(layer, name).read().createOrReplaceTempView(name)
        return sorted(views)
