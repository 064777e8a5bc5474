"""Generate a data dictionary for a lake or snapshot, with each table's Parquet path and column descriptions.

Tables are profiled at those paths with Spark's built-in Parquet reader, so the statistics match what other readers see.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit, struct
from pyspark.sql.types import NumericType

from reelgap.operators.reshape import create_small_dataframe
from reelgap.plans import bronze, checks, glossary
from reelgap.plans.study import Study
from reelgap.session import run_concurrently
from reelgap.settings import DEFAULT_SETTINGS, Platform, Settings
from reelgap.sources.folders import Folder, escape_glob
from reelgap.sources.lake import GOLD, REPORTS, Lake

ENTRY_SCHEMA = """
    layer string, table_name string, column_name string, data_type string, description string, is_key boolean,
    n_rows bigint, n_nulls bigint, min_value double, max_value double, path string"""

CAVEATS_MARKDOWN = """\
- **Raw means are not comparable between platforms.** Scales, audiences and days of collection all differ.
  Compare a film's position within each platform instead: `z` or `pct`.
- **A gap is `platform_b` minus `platform_a`**, the two being in alphabetical order. It is positive where `platform_b`
  places the film higher: between imdb and letterboxd, where letterboxd does.
- **Compare decades within one `quartile`.** The same vote cut keeps far more of a recent decade than of an early one.
- Each path is a folder of Parquet files that holds the whole table. Later jobs write elsewhere and never change it."""


class ColumnEntry(NamedTuple):
    """Metadata and statistics for one column. Min and max are set only for numeric columns with non-null values."""

    layer: str
    table_name: str
    column_name: str
    data_type: str
    description: str
    is_key: bool
    n_rows: int
    n_nulls: int
    min_value: float | None
    max_value: float | None
    path: str


@dataclass(frozen=True)
class DataDictionary:
    """The path to the Markdown data dictionary, and its entries as a DataFrame."""

    document: str
    entries: DataFrame


def list_known_platforms(
    lake: Lake, settings: Settings = DEFAULT_SETTINGS
) -> list[Platform]:
    """Return every platform with ratings in the lake, including the rater panel."""
    return [
        *settings.platforms,
        *bronze.list_added_platforms(Study(lake)),
        settings.panel,
    ]


def build_data_dictionary(lake: Lake, platforms: Sequence[Platform]) -> DataDictionary:
    """Describe the six published silver tables and all gold, as a new document and as ``reports/data_dictionary``."""
    table_names = [
        *(table_def.full_name for table_def in checks.SILVER_TABLES),
        *lake.versions(GOLD),
    ]
    table_profiles = run_concurrently(
        lake.spark, lambda name: _profile_table(lake, name), table_names
    )
    entries = [entry for columns in table_profiles for entry in columns]
    report = lake.table(REPORTS, "data_dictionary")
    version = report.replace(
        create_small_dataframe(lake.spark, entries, ENTRY_SCHEMA).coalesce(1)
    )
    file_name = f"dictionary-{version}.md"
    Folder(lake.spark, lake.root).add_text(
        file_name, _render_dictionary(entries, platforms)
    )
    return DataDictionary(f"{lake.root}/{file_name}", report.read(version))


def _profile_table(lake: Lake, full_name: str) -> list[ColumnEntry]:
    """Profile all columns of a table in a single pass."""
    (layer, name), path = full_name.split("/"), lake[full_name].path()
    df = lake.spark.read.parquet(escape_glob(path))
    agg_exprs = []
    for i, field in enumerate(df.schema):
        numeric_col = (
            df[i] if isinstance(field.dataType, NumericType) else lit(None)
        ).cast("double")
        agg_exprs.append(
            struct(count_if(df[i].isNull()), F.min(numeric_col), F.max(numeric_col))
        )
    n_rows, *column_stats = df.agg(count("*"), *agg_exprs).first()

    key_columns = glossary.GRAINS.get(name, glossary.UNKNOWN_GRAIN).key
    entries = []
    for (column, dtype), stats in zip(df.dtypes, column_stats):
        description = (
            glossary.get_column_description(name, column)
            or "Stored by another program."
        )
        entries.append(
            ColumnEntry(
                layer,
                name,
                column,
                dtype,
                description,
                column in key_columns,
                n_rows,
                *stats,
                path,
            )
        )
    return entries


def _render_dictionary(
    entries: Sequence[ColumnEntry], platforms: Sequence[Platform]
) -> str:
    platform_rows = [
        (p.name, f"{p.scale_min:g} to {p.scale_max:g}", p.collected_on, p.measure_kind)
        for p in platforms
    ]
    parts = [
        "# Data dictionary",
        CAVEATS_MARKDOWN,
        _render_markdown_table(
            ["Platform", "Scale", "Collected on", "Measure"], platform_rows
        ),
    ]
    for (layer, name, path, n_rows), columns in groupby(
        entries, lambda e: (e.layer, e.table_name, e.path, e.n_rows)
    ):
        grain = glossary.GRAINS.get(name, glossary.UNKNOWN_GRAIN)
        parts += [
            f"## {layer}/{name}",
            f"One row per {grain.row}; {n_rows:,} rows. Path: `{path}`",
            _render_markdown_table(
                ["Column", "Type", "Nulls", "Range", "Meaning"],
                list(map(_format_entry_cells, columns)),
            ),
        ]
    return "\n\n".join(parts) + "\n"


def _format_entry_cells(entry: ColumnEntry) -> tuple[str, ...]:
    name = f"`{entry.column_name}`" + (" (key)" if entry.is_key else "")
    value_range = (
        ""
        if entry.min_value is None
        else f"{entry.min_value:.7g} to {entry.max_value:.7g}"
    )
    return (
        name,
        f"`{entry.data_type}`",
        f"{entry.n_nulls:,}",
        value_range,
        entry.description,
    )


def _render_markdown_table(header: Sequence[str], rows: Sequence[Sequence]) -> str:
    return "\n".join(
        f"| {' | '.join(map(str, cells))} |"
        for cells in [header, ["---"] * len(header), *rows]
    )
