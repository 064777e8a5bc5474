"""End-to-end CLI tests, from downloaded files to a published snapshot and its report."""

import gzip
import shutil
from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from reelgap.cli import main
from reelgap.operators.divergence import PAIR_KEY
from reelgap.operators.facts import FACT_COLUMNS, FACT_KEY
from reelgap.plans import analysis, gold, silver, snapshots
from reelgap.plans.downloads import read_baseline
from reelgap.plans.freshness import update_stale_tables
from reelgap.plans.increments import merge_rating_increment
from reelgap.plans.platforms import add_rating_platform
from reelgap.plans.study import Study
from reelgap.queries.registry import build_expected_sql
from reelgap.settings import Settings
from reelgap.sources.lake import CommitLog, EmptyTableError, Lake, StoredTable
from tests import landing
from tests.awkward import make_log_line
from tests.support import (
    assert_matches_sql,
    assert_rows,
    data_dir,
    open_sources,
    collect_sorted_rows,
)

SMALL_FRAME_ARGS = ("--min-frame-titles", "1")


@pytest.fixture(scope="module")
def sources():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def run(spark):
    return lambda *args: main(list(map(str, args)), spark)


@pytest.fixture(scope="module")
def before_crawl(run, sources, tmp_path_factory):
    root = tmp_path_factory.mktemp("before_crawl")
    landing.write_downloads(sources, root / "landing")
    assert run("rebuild", root) == 0
    return root


@pytest.fixture(scope="module")
def finished(run, sources, before_crawl, tmp_path_factory):
    """Return the root of a lake whose second rebuild failed partway through and was then retried."""
    root = shutil.copytree(before_crawl, tmp_path_factory.mktemp("finished") / "lake")
    landing.write_lookup_log(sources, root / "landing")

    def write_then_fail(stored_table, *args, original_write=StoredTable._write):
        folders = original_write(stored_table, *args)
        if stored_table.folder.path.endswith("ratings_fact"):
            raise ConnectionError
        return folders

    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(StoredTable, "_write", write_then_fail)
        run("rebuild", root)
    assert not (root / "gold" / "pair_divergence").exists()
    assert run("rebuild", root, *SMALL_FRAME_ARGS) == 0
    return root


@pytest.fixture
def lake(spark, finished, tmp_path):
    """Return a per-test copy of the fully built lake that is safe to modify."""
    return Lake(spark, shutil.copytree(finished, tmp_path / "lake"))


def test_rebuild_stops_after_id_bridge_without_lookup_log(spark, run, before_crawl):
    partial_lake = Lake(spark, before_crawl)
    assert "id_bridge" in partial_lake.table_names("silver")
    assert "ratings_fact" not in partial_lake.table_names("silver")
    assert partial_lake.table_names("gold") == []
    assert run("stage", before_crawl, "validate") == 1


@pytest.mark.parametrize(
    ("layer", "name", "columns", "query"),
    [
        ("silver", "ratings_fact", FACT_COLUMNS, "build_ratings_fact"),
        ("gold", "pair_divergence", "*", "build_pair_divergence"),
        ("gold", "rating_drift", "*", "rating_drift"),
        ("gold", "age_gradient", "*", "age_gradient"),
        ("gold", "coverage_funnel", "*", "build_coverage_reports"),
        ("gold", "metadata_coverage", "*", "build_metadata_reports"),
        ("gold", "id_arbitration", "*", "arbitrate_id_conflicts"),
    ],
)
def test_stored_tables_match_reference_sql(lake, sources, layer, name, columns, query):
    assert_matches_sql(
        lake.table(layer, name).read().select(*columns),
        build_expected_sql(query),
        sources,
    )


def test_flatten_fails_and_keeps_existing_records_when_log_has_no_successful_fetch(
    lake, run, tmp_path
):
    (tmp_path / "other" / "tmdb_log").mkdir(parents=True)
    (tmp_path / "other" / "tmdb_log" / "movie-1.jsonl").write_text(
        make_log_line("movie", "tt1", 1, 404, None)
    )
    with pytest.raises(EmptyTableError):
        run("stage", lake.root, "flatten", "--landing", tmp_path / "other")
    assert not lake.table("bronze", "catalog_records").read().isEmpty()


def test_failed_check_returns_exit_code_1_and_blocks_publication(lake, run, tmp_path):
    assert run("check", lake.root) == 1
    assert collect_sorted_rows(
        lake.table("reports", "integrity_checks").read().filter(~col("passed")),
        "check_no",
    ) == [(1,)]
    assert run("publish", lake.root, tmp_path / "out") == 1
    assert not (tmp_path / "out").exists()


def test_snapshot_is_isolated_from_lake_changes_until_republished(
    spark, lake, table, tmp_path
):
    def publish() -> snapshots.Snapshot:
        study = Study(lake, settings=Settings(min_frame_titles=1))
        return snapshots.publish_snapshot(
            study, str(tmp_path / "out"), day=date(2026, 9, 13)
        )

    def read_snapshot_note() -> list[tuple]:
        return collect_sorted_rows(
            snapshots.open_snapshot(spark, first_snapshot.folder)
            .lake.table("gold", "note")
            .read()
        )

    lake.table("gold", "note").replace(table("text string", "old"))
    first_snapshot = publish()
    assert first_snapshot.folder.endswith("ratings-study-2026-09-13")
    assert first_snapshot.manifest["checks"] == "26/26 checks passed"
    assert first_snapshot.manifest["source_dates"]["letterboxd"] == "2023-10-10"
    assert [
        len(first_snapshot.lake.table_names(layer))
        for layer in ("bronze", "silver", "gold")
    ] == [0, 6, 13]

    lake.table("gold", "note").replace(table("text string", "new"))
    assert read_snapshot_note() == [("old",)]
    publish()
    assert read_snapshot_note() == [("new",)]


def test_report_requires_only_a_snapshot(spark, lake, run, sources, tmp_path):
    assert run("publish", lake.root, tmp_path / "out", *SMALL_FRAME_ARGS) == 0
    assert (
        run(
            "report",
            tmp_path / "findings",
            "--snapshot",
            next((tmp_path / "out").iterdir()),
        )
        == 0
    )
    findings_lake = Lake(spark, tmp_path / "findings")
    assert findings_lake.table_names("reports") == sorted(
        table.name for table in analysis.FINDING_TABLES + analysis.FOLLOW_UP_TABLES
    )
    for name in (
        "pair_agreement",
        "runtime_effect",
        "visibility_profile",
        "platform_summary",
    ):
        assert (
            assert_matches_sql(
                findings_lake.table("reports", name).read(),
                build_expected_sql(name),
                sources,
            )
            > 0
        )


def test_crawling_catalog_export_leaves_no_pending_lookups(
    spark, run, sources, before_crawl, tmp_path
):
    root = shutil.copytree(before_crawl, tmp_path / "lake")
    records = (
        open_sources(sources)
        .sql(f"SELECT response FROM ({build_expected_sql('last_successes')})")
        .fetchall()
    )
    (tmp_path / "catalog.jsonl").write_text(
        "\n".join(text for (text,) in records), "utf-8"
    )
    assert run("crawl", root, tmp_path / "catalog.jsonl") == 0
    assert Lake(spark, root).table("reports", "pending_lookups").read().isEmpty()
    summary = Lake(spark, root).table("reports", "lookup_summary").read().first()
    assert summary.n_confirmed > 10 * summary.n_unconfirmed


def test_merge_is_idempotent_and_publish_requires_refreshed_gold(lake, run, tmp_path):
    def get_vote_totals() -> list[int]:
        fact_df = lake.table("silver", "ratings_fact").read()
        drift_df = lake.table("gold", "rating_drift").read()
        return [
            fact_df.groupBy().sum("n_votes").first()[0],
            drift_df.groupBy().sum("n_ratings").first()[0],
        ]

    movie = (
        lake.table("silver", "primary_links")
        .read()
        .join(lake.table("silver", "titles").read(), "title_id")
        .first()
    )
    new_ratings = [f"{user},{movie.movie_id},4.5,1600000000\n" for user in (-1, -2)]
    (tmp_path / "new.csv").write_text("".join(["user,movie,rating,ts\n", *new_ratings]))
    (tmp_path / "requests.csv").write_text("id,kind,user,year\n1,user,-2,\n")
    totals_before = get_vote_totals()
    assert [
        run("merge", lake.root, "november", tmp_path / "new.csv") for _ in range(2)
    ] == [0, 0]
    assert run("retract", lake.root, tmp_path / "requests.csv") == 0
    assert lake.stale_tables("gold") == [
        "normalized_ratings",
        "pair_divergence",
        "rating_drift",
    ]
    assert run("publish", lake.root, tmp_path / "out", *SMALL_FRAME_ARGS) == 1

    assert run("stage", lake.root, "facts") == run("refresh", lake.root) == 0
    assert get_vote_totals() == [total + 1 for total in totals_before]
    assert run("publish", lake.root, tmp_path / "out", *SMALL_FRAME_ARGS) == 0


@pytest.mark.parametrize(
    "last_commit", ["ml32_ratings", "ratings_by_year", "ratings_fact"]
)
def test_merge_interrupted_after_any_commit_blocks_publication_until_completed(
    lake, table, tmp_path, last_commit
):
    def commit_then_fail(commit_log, *args, original_add=CommitLog.add, **kwargs):
        commit = original_add(commit_log, *args, **kwargs)
        if commit_log._folder.path.endswith(f"{last_commit}/commits"):
            raise ConnectionError
        return commit

    def get_vote_totals(target_lake: Lake) -> list[int]:
        fact_df = target_lake["silver/ratings_fact"].read().filter("platform = 'ml32'")
        drift_df = target_lake["gold/rating_drift"].read()
        return [
            fact_df.groupBy().sum("n_votes").first()[0],
            drift_df.groupBy().sum("n_ratings").first()[0],
        ]

    settings = Settings(min_frame_titles=1)
    totals_before = get_vote_totals(lake)
    movie = (
        lake["silver/primary_links"]
        .read()
        .join(lake["silver/titles"].read(), "title_id")
        .first()
    )
    increment_df = table(
        "user_id long, movie_id long, rating double, ts long",
        (-1, movie.movie_id, 4.5, 1_600_000_000),
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(CommitLog, "add", commit_then_fail)
        merge_rating_increment(Study(lake), "november", increment_df)
    with pytest.raises(
        snapshots.PublicationRefused,
        match=f"{last_commit}, which changed|ratings_by_year, which",
    ):
        snapshots.publish_snapshot(
            Study(lake, settings=settings), str(tmp_path / "out")
        )

    # Refreshing gold from its direct inputs must not unblock publication while upstream tables are stale.
    Study(lake).store(gold.normalized_ratings, gold.pair_divergence, gold.rating_drift)
    if last_commit != "ratings_fact":
        with pytest.raises(
            snapshots.PublicationRefused, match=f"{last_commit}, which changed"
        ):
            snapshots.publish_snapshot(
                Study(lake, settings=settings), str(tmp_path / "out")
            )
        assert "ratings_fact" in update_stale_tables(lake)
    assert not (tmp_path / "out").exists()
    snapshot = snapshots.publish_snapshot(
        Study(lake, settings=settings), str(tmp_path / "out")
    )
    assert get_vote_totals(snapshot.lake) == [totals_before[0] + 1] * 2


def test_study_pinned_to_stale_versions_cannot_publish(lake, tmp_path):
    study = Study(lake, settings=Settings(min_frame_titles=1))
    study.get(gold.rating_drift)
    Study(lake).store(gold.rating_drift)
    with pytest.raises(snapshots.PublicationRefused, match="gold/rating_drift"):
        snapshots.publish_snapshot(study, str(tmp_path / "out"))


def test_update_matches_full_rebuild_and_preserves_baseline_after_interruption(
    spark, lake, run, tmp_path
):
    versions_before = lake.versions("bronze", "silver", "gold")
    baseline_titles = collect_sorted_rows(lake["silver/titles"].read())
    dropped_id, promoted_id = [
        title_id
        for (title_id,) in collect_sorted_rows(
            lake["silver/titles"].read().filter("quartile = 1"), "title_id"
        )
    ][:2]
    dump_path = tmp_path / "lake/landing/imdb_ratings/dump.tsv.gz"
    vote_overrides = {dropped_id: "4999", promoted_id: "99999999"}
    rows = [
        line.split("\t")
        for line in gzip.decompress(dump_path.read_bytes()).decode().splitlines()
    ]
    dump_path.write_bytes(
        gzip.compress(
            "\n".join(
                f"{title_id}\t{mean}\t{vote_overrides.get(title_id, n_votes)}"
                for title_id, mean, n_votes in rows
            ).encode()
        )
    )

    def write_or_fail(stored_table, *args, original_write=StoredTable._write):
        if stored_table.name == "silver/titles" and "origin" in args[0].columns:
            raise ConnectionError
        return original_write(stored_table, *args)

    update_args = (
        "update",
        lake.root,
        "imdb_ratings",
        "wikidata_ids",
        *SMALL_FRAME_ARGS,
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(StoredTable, "_write", write_or_fail)
        run(*update_args)
    assert run(*update_args) == 0
    versions_after = lake.versions("bronze", "silver", "gold")
    assert all(
        versions_after[name] == versions_before[name]
        for name in ("bronze/wikidata_ids", "silver/slug_totals")
    )
    assert (
        run(*update_args) == 0
        and lake.versions("bronze", "silver", "gold") == versions_after
    )

    changes = dict(
        collect_sorted_rows(lake["reports/title_changes"].read(), "title_id", "change")
    )
    assert (changes[dropped_id], changes[promoted_id], len(changes)) == (
        "left",
        "moved",
        len(baseline_titles),
    )
    assert dict(
        collect_sorted_rows(lake["reports/change_counts"].read(), "change", "n_titles")
    ) == Counter(changes.values())
    assert (
        collect_sorted_rows(read_baseline(lake, "silver", "titles")) == baseline_titles
    )
    assert lake["reports/pending_lookups"].exists()

    assert (
        run(
            "rebuild",
            tmp_path / "rebuilt",
            "--landing",
            tmp_path / "lake/landing",
            *SMALL_FRAME_ARGS,
        )
        == 0
    )
    for name in lake.versions("silver", "gold"):
        assert_rows(
            lake[name].read(),
            collect_sorted_rows(Lake(spark, tmp_path / "rebuilt")[name].read()),
        )


def test_data_dictionary_is_included_in_snapshots_and_paths_are_readable_after_merge(
    lake, run, tmp_path
):
    assert run("publish", lake.root, tmp_path / "out", *SMALL_FRAME_ARGS) == 0
    snapshot = snapshots.open_snapshot(
        lake.spark, str(next((tmp_path / "out").iterdir()))
    )
    dictionary_text = Path(snapshot.folder, snapshot.manifest["dictionary"]).read_text()
    assert (
        dictionary_text.count(f"Path: `{snapshot.lake.root}/") == 18
        and lake.root not in dictionary_text
    )
    assert (
        "| letterboxd | 0.5 to 5 | 2023-10-10 | cumulative |" in dictionary_text
        and "not comparable" in dictionary_text
    )

    merge_rating_increment(Study(lake), "again", lake["bronze/ml32_ratings"].read())
    assert run("dictionary", lake.root) == 0
    entries = lake["reports/data_dictionary"].read().collect()
    for name, path in {
        (f"{entry.layer}/{entry.table_name}", entry.path) for entry in entries
    }:
        arrow_table, key_columns = pq.read_table(path), [
            e.column_name for e in entries if e.path == path and e.is_key
        ]
        assert_rows(
            lake[name].read(), [tuple(row.values()) for row in arrow_table.to_pylist()]
        )
        assert (
            name == "silver/title_countries"
            or arrow_table.group_by(key_columns).aggregate([]).num_rows
            == arrow_table.num_rows
        )
        assert f"`{path}`" in Path(lake.root, "dictionary-1.md").read_text()


def test_source_path_markers_and_collection_date_can_be_overridden(
    lake, run, tmp_path, caplog
):
    export_path = tmp_path / "query [1].tsv"
    options = [
        "--source",
        f"wikidata_ids={export_path}",
        "--blank-node-prefix",
        "_:",
        "--catalog-url-marker",
        "/film/",
    ]
    assert run("stage", lake.root, "ingest", *options) == 1
    assert "Source wikidata_ids is missing" in caplog.text

    export_path.write_text('?a\t?b\t?c\n"tt1"\t_:b0\t"https://films.example/film/7"\n')
    assert run("stage", lake.root, "ingest", *options) == 0
    assert collect_sorted_rows(lake.table("bronze", "wikidata_ids").read()) == [
        ("tt1", None, 7)
    ]
    assert run("stage", lake.root, "facts", "--collected-on", "ml1=2003-01-31") == 0
    assert set(
        collect_sorted_rows(
            lake.table("silver", "demographic_fact").read(), "collected_on"
        )
    ) == {(date(2003, 1, 31),)}


def test_profile_stores_source_row_counts_and_schemas(lake, run, sources):
    assert run("profile", lake.root) == 0
    for report in ("edition_summary", "source_row_counts"):
        assert (
            assert_matches_sql(
                lake.table("reports", report).read(),
                build_expected_sql(report),
                sources,
            )
            > 0
        )
    column_types = collect_sorted_rows(
        lake.table("reports", "source_schemas").read(),
        "source",
        "column_name",
        "inferred_type",
    )
    assert len({source for source, _, _ in column_types}) == 8
    assert ("movielens_links", "imdb_id", "string") in column_types and (
        "ml1_users",
        "age_code",
        "bigint",
    ) in column_types
    assert ("box_office", "date", "date") in column_types


def test_diagnose_lists_titles_not_covered_by_id_bridge(lake, run, sources):
    assert run("diagnose", lake.root) == 0
    uncovered_df = lake.table("reports", "top_uncovered_titles").read()
    assert (
        assert_matches_sql(
            uncovered_df, build_expected_sql("top_uncovered_titles"), sources
        )
        > 0
    )


def test_query_writes_result_to_output_path(spark, run, sources, tmp_path):
    assert (
        run("query", "volume_histogram", sources, "--output", tmp_path / "result") == 0
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")),
        build_expected_sql("volume_histogram"),
        sources,
    )
