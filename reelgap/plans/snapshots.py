"""Publish the analyst-facing tables as a dated snapshot, provided they are up to date and pass all integrity checks.

A snapshot folder contains each release's tables and data dictionary, plus the manifests that reference them::

    <destination>/ratings-study-2026-09-13/release-<id>/silver/...
    <destination>/ratings-study-2026-09-13/release-<id>/dictionary-1.md
    <destination>/ratings-study-2026-09-13/manifests/00000001.json

The manifest is written last, so replacing a snapshot is atomic.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, date, datetime
from uuid import uuid4

from pyspark.sql import SparkSession

from reelgap.plans import checks
from reelgap.plans.dictionary import build_data_dictionary, list_known_platforms
from reelgap.plans.study import Study
from reelgap.session import run_concurrently
from reelgap.settings import Settings
from reelgap.sources.folders import Folder
from reelgap.sources.lake import GOLD, CommitLog, Lake, MissingTableError


class PublicationRefused(Exception):
    """Raised before anything is written if a table is stale or an integrity check fails."""


@dataclass(frozen=True)
class Snapshot:
    """A published snapshot, whose tables are read through the regular ``Lake`` API."""

    folder: str
    manifest: dict
    lake: Lake


def open_snapshot(spark: SparkSession, folder: str) -> Snapshot:
    manifest = CommitLog(Folder(spark, folder) / "manifests").latest()
    if manifest is None:
        raise MissingTableError(f"{folder} holds no published snapshot")
    return Snapshot(folder, manifest, Lake(spark, f"{folder}/{manifest['release']}"))


def publish_snapshot(
    study: Study,
    destination: str,
    settings: Settings | None = None,
    name: str = "ratings-study",
    day: date | None = None,
) -> Snapshot:
    """Validate the lake, then copy six silver tables and all gold tables into a snapshot.

    Table versions are pinned, so the validated versions are the ones copied, and their lineage must be up to date
    back to bronze. An interrupted or concurrent job therefore cannot produce an inconsistent snapshot.

    Raises ``PublicationRefused`` if a table is stale or an integrity check fails.
    """
    lake = study.lake
    settings = settings or study.settings
    gold_versions = lake.versions(GOLD)
    _raise_if_stale(lake, gold_versions)
    versions = gold_versions | study.versions_behind(*checks.CHECKED)
    _raise_if_stale(lake, versions)
    verdict = checks.read_verdict(checks.check_results(study, settings))
    if not verdict.passed:
        raise PublicationRefused(str(verdict))
    table_names = sorted(
        [*gold_versions, *(table_def.full_name for table_def in checks.SILVER_TABLES)]
    )
    tables = {
        full_name: lake[full_name].read(versions[full_name])
        for full_name in table_names
    }

    now = datetime.now(UTC)
    day = day or now.date()
    folder = Folder(lake.spark, f"{destination}/{name}-{day}")
    release = f"release-{uuid4().hex}"
    snapshot_lake = Lake(lake.spark, f"{folder.path}/{release}")
    run_concurrently(
        lake.spark,
        lambda full_name: snapshot_lake[full_name].replace(tables[full_name]),
        tables,
    )
    platforms = list_known_platforms(lake, settings)
    data_dictionary = build_data_dictionary(snapshot_lake, platforms)

    manifest = {
        "name": f"{name}-{day}",
        "date": str(day),
        "published_at": now.isoformat(),
        "checks": str(verdict),
        "source_dates": {
            platform.name: str(platform.collected_on) for platform in platforms
        },
        "dictionary": data_dictionary.document.removeprefix(f"{folder.path}/"),
        "release": release,
        "tables": {full_name: dict(df.dtypes) for full_name, df in tables.items()},
        "lake_versions": {full_name: versions[full_name] for full_name in table_names},
    }
    manifest_log = CommitLog(folder / "manifests")
    return Snapshot(
        folder.path,
        manifest_log.add(manifest, after=manifest_log.latest()),
        snapshot_lake,
    )


def _raise_if_stale(lake: Lake, versions: Mapping[str, int]) -> None:
    if stale_lineage := lake.why_stale(versions):
        example = " <- ".join(min(stale_lineage.values(), key=len))
        raise PublicationRefused(
            f"Refresh the lake first: {', '.join(stale_lineage)} are stale ({example}, which changed)"
        )
