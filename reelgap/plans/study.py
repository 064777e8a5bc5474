"""Table definitions and the ``Study`` class that resolves them to DataFrames.

Each table is defined once, as a function of its upstream tables. The same definition works for a
production lake, where each stage reads the stored output of earlier stages, and for ad hoc queries,
where dependencies are derived directly from the raw sources.
"""

import logging
from collections.abc import Callable, Mapping
from copy import copy
from dataclasses import dataclass
from threading import Lock
from typing import Self

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from reelgap.operators.quality import Rule
from reelgap.operators.skew import limit_broadcast_size
from reelgap.session import run_concurrently
from reelgap.settings import DEFAULT_SETTINGS, Settings
from reelgap.sources.lake import REPORTS, Lake, Layout, Partition
from reelgap.sources.raw import ParquetSources, RawSources
from reelgap.sources.scratch import materialize, new_scratch_path

log = logging.getLogger("reelgap")

MAX_LOGGED_ROWS = 30


@dataclass(frozen=True, eq=False)
class Table:
    """Defines how a table is derived and where it is stored. A table with no layer is a view and is never stored.

    The row count and the violation counts for ``rules`` are collected during the write.
    ``arranged`` and ``sole_partition`` describe the derived DataFrame; see ``StoredTable.replace``.
    """

    name: str
    layer: str | None
    derive: Callable[["Study"], DataFrame]
    reused: bool = False
    allow_empty: bool = True
    layout: Layout = Layout()
    rules: Callable[[DataFrame, Settings], Mapping[str, Rule]] | None = None
    arranged: bool = False
    sole_partition: Partition | None = None

    @property
    def full_name(self) -> str:
        return f"{self.layer}/{self.name}"


def table(layer: str | None, *, name: str | None = None, **options):
    """Return a decorator that turns a function into a ``Table``. Set ``reused`` if consumers read it repeatedly."""
    return lambda derive: Table(name or derive.__name__, layer, derive, **options)


def view(*, reused: bool = False):
    return table(None, reused=reused)


class Study:
    """Resolves a lake's tables for a single job, pinning each table to the version first returned."""

    def __init__(
        self,
        lake: Lake,
        sources: RawSources | None = None,
        settings: Settings = DEFAULT_SETTINGS,
    ):
        self.spark = lake.spark
        self.lake = lake
        self.sources = sources
        self.settings = settings
        # Lineage: the stored table versions read so far, overall (``inputs``) and per table (``_versions``).
        self.inputs: dict[str, int] = {}
        self._versions: dict[Table, dict[str, int]] = {}
        self._to_store: set[Table] = set()
        self._to_keep: set[Table] = set()
        self._rows: dict[Table, DataFrame] = {}
        self._materialized: set[Table] = set()
        self._failures: dict[Table, Exception] = {}
        self._locks: dict[Table, Lock] = {}

    def has(self, table_def: Table) -> bool:
        """Return whether the table is read from the lake."""
        return table_def.layer is not None

    def __getitem__(self, table_def: Table) -> DataFrame:
        with self._locks.setdefault(table_def, Lock()):
            # Re-raise the cached error so that steps waiting on a failed table do not each retry it.
            if table_def in self._failures:
                raise self._failures[table_def]
            try:
                df = self._prepare(table_def)
            except Exception as exc:
                self._failures[table_def] = exc
                raise
            self.inputs.update(self._versions.get(table_def, {}))
            return df

    def optional(self, layer: str, name: str) -> DataFrame | None:
        """Read an optional stored table that has no upstream tables, or return ``None`` if it does not exist."""
        stored_table = self.lake.table(layer, name)
        version = self.inputs[stored_table.name] = stored_table.version()
        return stored_table.read(version) if version else None

    def versions_behind(self, *tables: Table) -> dict[str, int]:
        """Return the stored versions these tables were resolved from, keeping the oldest on conflict."""
        self.get(*tables)
        return dict(
            sorted(
                (
                    item
                    for table_def in tables
                    for item in self._versions[table_def].items()
                ),
                reverse=True,
            )
        )

    def measured(self, table_def: Table) -> dict[str, int]:
        """Return the write metrics for the table's pinned version, or an empty dict if it is not stored."""
        if not self.has(table_def):
            return {}
        return self.lake[table_def.full_name].measured(
            self.versions_behind(table_def)[table_def.full_name]
        )

    def get(self, *tables: Table) -> list[DataFrame]:
        """Return a DataFrame for each table, running any required computation concurrently."""
        return run_concurrently(self.spark, self.__getitem__, tables)

    def keep(self, table_def: Table) -> DataFrame:
        """Return a table for repeated reads, eagerly materializing it unless it is stored in the lake."""
        return self.keep_all(table_def)[0]

    def keep_all(self, *tables: Table) -> list[DataFrame]:
        return self.sharing(*tables).get(*tables)

    def sharing(self, *tables: Table) -> Self:
        """Mark tables as shared by several steps of the job, so that each is computed only once."""
        self._to_keep.update(tables)
        return self

    def store(self, *tables: Table) -> Self:
        """Derive these tables and overwrite them in the lake. Dependents among them read the newly written versions."""
        self._failures.clear()
        for table_def in tables:
            self._rows.pop(table_def, None)
        self._to_store.update(tables)
        with limit_broadcast_size(self.spark):
            self.get(*tables)
        return self

    def _prepare(self, table_def: Table) -> DataFrame:
        if table_def not in self._rows:
            self._rows[table_def] = self._load(table_def)
        should_materialize = (
            table_def.reused or table_def in self._to_keep
        ) and not self.has(table_def)
        if should_materialize and table_def not in self._materialized:
            self._rows[table_def] = materialize(self._rows[table_def], table_def.name)
            self._materialized.add(table_def)
        return self._rows[table_def]

    def _load(self, table_def: Table) -> DataFrame:
        if table_def in self._to_store:
            return self._write(table_def)
        return self._read(table_def) if self.has(table_def) else self._derive(table_def)

    def _derive(self, table_def: Table) -> DataFrame:
        # The shallow copy shares all state except ``inputs``, which tracks only this table's dependencies.
        scoped_study = copy(self)
        scoped_study.inputs = self._versions[table_def] = {}
        return table_def.derive(scoped_study)

    def _read(self, table_def: Table) -> DataFrame:
        stored_table = self.lake.table(table_def.layer, table_def.name)
        version = stored_table.version()
        self._versions[table_def] = {stored_table.name: version}
        return stored_table.read(version)

    def _write(self, table_def: Table) -> DataFrame:
        derived_df = self._derive(table_def)
        stored_table = self.lake.table(table_def.layer, table_def.name)
        rules = (
            table_def.rules(derived_df, self.settings).values()
            if table_def.rules
            else ()
        )
        metrics = {rule.fingerprint: rule.violations for rule in rules}
        write_options = {
            "arranged": table_def.arranged,
            "sole_partition": table_def.sole_partition,
        }
        inputs = self._versions[table_def]
        version = stored_table.replace(
            derived_df,
            table_def.layout,
            inputs,
            table_def.allow_empty,
            metrics,
            **write_options,
        )
        stored_df, self._versions[table_def] = stored_table.read(version), {
            stored_table.name: version
        }
        log.debug("Stored %s/%s", table_def.layer, table_def.name)
        if table_def.layer == REPORTS and log.isEnabledFor(logging.INFO):
            log.info("%s\n%s", table_def.name, _format_preview(stored_df))
        return stored_df


def _format_preview(report_df: DataFrame) -> str:
    rows = report_df.take(MAX_LOGGED_ROWS + 1)
    if not rows:
        return "(no rows)"
    text = pd.DataFrame(
        rows[:MAX_LOGGED_ROWS], columns=report_df.columns, dtype=object
    ).to_string(index=False)
    return (
        f"{text}\n(the stored table has more rows)"
        if len(rows) > MAX_LOGGED_ROWS
        else text
    )


class AdHocStudy(Study):
    """A study that needs no upstream job: any table it has not stored itself is derived from the raw sources."""

    def has(self, table_def: Table) -> bool:
        return table_def in self._to_store


def create_ad_hoc_study(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> AdHocStudy:
    """Create a study over a folder of Parquet sources, backed by a temporary lake scoped to the Spark application."""
    return AdHocStudy(
        Lake(spark, new_scratch_path(spark, "lake")),
        ParquetSources(spark, data_dir),
        settings,
    )
