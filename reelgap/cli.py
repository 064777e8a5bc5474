"""The command line: ``python -m reelgap <command>``. A failed integrity check gives exit status 1."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from reelgap.operators.reshape import create_small_dataframe
from reelgap.plans import (
    analysis,
    bronze,
    checks,
    crawl,
    gold,
    increments,
    modelling,
    profile,
    reports,
    silver,
    stages,
)
from reelgap.plans.dictionary import build_data_dictionary, list_known_platforms
from reelgap.plans.downloads import TABLES_BY_SOURCE, apply_new_download
from reelgap.plans.freshness import refresh_gold
from reelgap.plans.platforms import add_rating_platform
from reelgap.plans.snapshots import PublicationRefused, open_snapshot, publish_snapshot
from reelgap.plans.study import AdHocStudy, Study, log
from reelgap.plans.undeclared import load_undeclared_feeds
from reelgap.queries.registry import discover_queries
from reelgap.session import build_session
from reelgap.settings import CUMULATIVE, DEFAULT_SETTINGS, WINDOW, Platform, Settings
from reelgap.sources import schemas
from reelgap.sources.buckets import open_bucketed_views
from reelgap.sources.delimited import read_typed_csv
from reelgap.sources.lake import LAYERS, Lake, MissingTableError
from reelgap.sources.lines import read_numbered_lines
from reelgap.sources.raw import (
    MULTILINE_SOURCES,
    LandingZone,
    MissingSourceError,
    ParquetSources,
    RawSources,
    read_source,
)

THRESHOLDS = {
    "min_votes": "imdb votes that a movie needs to be in the frame",
    "min_ratings": "ratings that a mean must rest on",
    "min_cell_titles": "titles that a reported cell needs",
    "min_origin_titles": "titles that a country needs to be reported",
    "min_genre_titles": "titles that a genre needs in every age band",
    "min_frame_titles": "titles that the frame needs to pass its check",
}
MARKERS = {
    "blank_node_prefix": "how an unknown value starts in the id export",
    "catalog_url_marker": "what precedes the id in a catalogue URL",
}


def _assignment(text: str) -> tuple[str, str]:
    name, _, value = text.partition("=")
    if not value:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text}")
    return name, value


def _build_sources(lake: Lake, args: argparse.Namespace) -> RawSources:
    if args.parquet:
        return ParquetSources(lake.spark, args.parquet)
    folder = args.landing or stages.get_default_landing_zone(lake).folder
    return LandingZone(
        lake.spark, folder, dict(args.source), [*MULTILINE_SOURCES, *args.multiline]
    )


def _build_study(
    spark: SparkSession, args: argparse.Namespace, kind: type[Study] = Study
) -> Study:
    lake = Lake(spark, args.lake)
    settings = Settings(
        years=tuple(args.years),
        **{name: getattr(args, name) for name in THRESHOLDS | MARKERS},
    )
    days = {platform: date.fromisoformat(day) for platform, day in args.collected_on}
    return kind(lake, _build_sources(lake, args), settings.with_collection_dates(days))


def run_profile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Profile the raw sources and calibrate the vote cut."""
    profile.profile_sources(_build_study(spark, args, AdHocStudy), diagnostics=True)


def run_rebuild(spark: SparkSession, args: argparse.Namespace) -> int:
    """Rebuild bronze, silver and gold and check them; without a lookup log, stop after the bridge."""
    study = _build_study(spark, args)
    verdict = stages.rebuild(study.lake, study.sources, study.settings)
    return 0 if verdict is None or verdict.passed else 1


def run_stage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one stage of the rebuild from the tables stored so far."""
    _build_study(spark, args).store(*stages.ALL[args.name])


def run_crawl(spark: SparkSession, args: argparse.Namespace) -> None:
    """Confirm the bridge's ids against a catalogue export, resuming the landing zone's lookup log."""
    study = _build_study(spark, args)
    if not isinstance(study.sources, LandingZone):
        raise SystemExit(
            "A crawl appends to a landing zone, so it cannot run with --parquet"
        )
    catalog = crawl.TableCatalog.from_export(spark.read.text(args.catalog))
    crawl.crawl_catalog(
        study[silver.proposed_bridge],
        study[bronze.wikidata_ids],
        catalog,
        study.sources.log_folder,
    )
    study.store(*reports.CRAWL_STATUS_REPORTS)


def run_merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add a delivery of new ml32 ratings to bronze and the stored fact, unless it has been added before."""
    ratings = read_typed_csv(spark, args.ratings, schemas.TABLES["ml32_ratings"])
    added = increments.merge_rating_increment(
        _build_study(spark, args), args.delivery, ratings
    )
    log.info(
        "Delivery %s %s",
        args.delivery,
        "was added" if added else "had been added before",
    )


def run_retract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take the ml32 ratings of deleted users and withdrawn years out of the stored fact, for good."""
    requests = read_typed_csv(
        spark, args.requests, schemas.TABLES["rating_retractions"]
    )
    log.info(
        "%d users and years were newly withdrawn",
        increments.retract_ratings(_build_study(spark, args), requests),
    )


def run_update(spark: SparkSession, args: argparse.Namespace) -> int:
    """Take in sources that were downloaded anew, recompute what rests on them, and report which titles changed."""
    study = _build_study(spark, args)
    downloads = {name: read_source(study.sources, name) for name in args.names}
    return (
        0
        if apply_new_download(
            study.lake, downloads, study.settings, study.sources
        ).passed
        else 1
    )


def run_add_platform(spark: SparkSession, args: argparse.Namespace) -> int:
    """Add a further platform from its raw ratings, and carry it through the fact, gold and the checks."""
    study = _build_study(spark, args)
    platform = Platform(args.name, *args.scale, args.date, args.measure)
    ratings = read_typed_csv(
        spark, args.ratings, None, multiline=args.name in args.multiline
    )
    return (
        0
        if add_rating_platform(
            study.lake, platform, ratings, study.settings
        ).verdict.passed
        else 1
    )


def run_load_feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a dirty CSV feed whose columns and types are not declared, and set its misfits aside."""
    lines = {args.name: read_numbered_lines(spark, args.path)}
    load_undeclared_feeds(Lake(spark, args.lake), lines, args.min_share).orderBy(
        "column_no"
    ).show(args.rows, False)


def run_dictionary(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write down where any Parquet reader finds each published table, and what its columns mean."""
    study = _build_study(spark, args)
    log.info(
        "Wrote %s",
        build_data_dictionary(
            study.lake, list_known_platforms(study.lake, study.settings)
        ).document,
    )


def run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reconcile gold with the stored fact, and rewrite the tables that are stale or damaged."""
    study = _build_study(spark, args)
    refresh_gold(study.lake, study.settings, study.sources).show(truncate=False)


def run_check(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the 26 integrity checks on the stored tables."""
    return 0 if checks.check_lake(_build_study(spark, args)).passed else 1


def run_diagnose(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report where a finished lake loses titles, ids and age classes."""
    _build_study(spark, args).store(*reports.DIAGNOSTIC_REPORTS)


def run_model(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the dashboard cube, principal components, clusters and gap predictions to gold."""
    _build_study(spark, args).store(gold.disagreement_cube, *modelling.MODEL_TABLES)


def run_publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Freeze the lake into a dated snapshot if no table is stale and every check passes."""
    log.info(
        "Published %s",
        publish_snapshot(_build_study(spark, args), args.destination).folder,
    )


def run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the study's findings in the lake, computed from the lake itself or from a snapshot."""
    study = _build_study(spark, args)
    opened = open_snapshot(spark, args.snapshot).lake if args.snapshot else study.lake
    analysis.build_analysis_report(opened, study.lake, study.settings).store(
        *analysis.FOLLOW_UP_TABLES
    )


def run_tables(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the stored tables with their row counts."""
    lake = Lake(spark, args.lake)
    counts = list(lake.row_counts(*LAYERS).items())
    if not counts:
        raise MissingTableError(f"{lake.root} holds no tables")
    create_small_dataframe(spark, counts, "table_name string, row_count bigint").show(
        len(counts), truncate=False
    )


def run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the result of a Spark SQL statement over the stored tables."""
    lake = Lake(spark, args.lake)
    lake.open_views(LAYERS)
    if args.buckets:
        open_bucketed_views(lake, args.buckets)
    spark.sql(args.statement).show(args.rows, truncate=False)


def run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer one ready-made query straight from a folder of Parquet sources."""
    result = discover_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    on_lake = argparse.ArgumentParser(add_help=False)
    on_lake.add_argument("lake", help="folder of the lake")
    on_study = argparse.ArgumentParser(add_help=False, parents=[on_lake])
    source = on_study.add_mutually_exclusive_group()
    source.add_argument(
        "--landing", help="folder of the downloaded files (default: LAKE/landing)"
    )
    source.add_argument(
        "--parquet",
        help="folder of the sources as Parquet, instead of downloaded files",
    )
    repeatable = {"action": "append", "default": []}
    on_study.add_argument(
        "--source",
        type=_assignment,
        metavar="NAME=PATH",
        help="a source that lies elsewhere",
        **repeatable,
    )
    on_study.add_argument(
        "--multiline",
        metavar="NAME",
        help="a CSV source with line breaks in fields",
        **repeatable,
    )
    on_study.add_argument(
        "--collected-on",
        type=_assignment,
        metavar="PLATFORM=DATE",
        help="when a platform was collected",
        **repeatable,
    )
    for name, meaning in MARKERS.items():
        option = f"--{name.replace('_', '-')}"
        default = getattr(DEFAULT_SETTINGS, name)
        on_study.add_argument(
            option,
            default=default,
            metavar="TEXT",
            help=f"{meaning} (default: {default})",
        )
    on_study.add_argument(
        "--years",
        type=int,
        nargs=2,
        default=DEFAULT_SETTINGS.years,
        metavar=("FIRST", "LAST"),
    )
    for name, meaning in THRESHOLDS.items():
        option = f"--{name.replace('_', '-')}"
        default = getattr(DEFAULT_SETTINGS, name)
        on_study.add_argument(
            option,
            type=int,
            default=default,
            metavar="N",
            help=f"{meaning} (default: {default})",
        )
    showing = argparse.ArgumentParser(add_help=False)
    showing.add_argument(
        "--rows", type=int, default=40, help="rows to show (default: 40)"
    )

    parser = argparse.ArgumentParser(
        prog="reelgap", description="Compare how platforms rate the same films."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *parents: argparse.ArgumentParser, **options
    ) -> argparse.ArgumentParser:
        name = run.__name__.removeprefix("run_").replace("_", "-")
        subparser = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=parents, **options
        )
        subparser.set_defaults(run=run)
        return subparser

    command(run_profile, on_study)
    command(run_rebuild, on_study)
    command(run_stage, on_study).add_argument("name", choices=stages.ALL)
    command(run_crawl, on_study).add_argument(
        "catalog", help="JSONL files with one catalogue record per line"
    )
    merge = command(run_merge, on_study)
    merge.add_argument("delivery", help="a name that identifies this delivery")
    merge.add_argument("ratings", help="CSV files with the new ratings")
    command(run_retract, on_study).add_argument(
        "requests", help="CSV files of request id, kind, user id and year"
    )
    update = command(run_update, on_study)
    update.add_argument(
        "names",
        nargs="+",
        choices=TABLES_BY_SOURCE,
        metavar="source",
        help="a source with new files",
    )
    addition = command(run_add_platform, on_study)
    addition.add_argument("name", help="the platform's name in the fact")
    addition.add_argument(
        "ratings", help="CSV files whose header has rating, and title_id or movie_id"
    )
    addition.add_argument(
        "--scale", type=float, nargs=2, required=True, metavar=("LOWEST", "HIGHEST")
    )
    addition.add_argument(
        "--date", type=date.fromisoformat, required=True, help="the day of collection"
    )
    addition.add_argument("--measure", choices=[CUMULATIVE, WINDOW], default=CUMULATIVE)
    feed = command(run_load_feed, on_lake, showing)
    feed.add_argument("name", help="the feed becomes the bronze table feed_NAME")
    feed.add_argument("path", help="CSV files with a header")
    feed.add_argument(
        "--min-share",
        type=float,
        default=0.95,
        help="values that a type must fit (default: 0.95)",
    )
    command(run_dictionary, on_study)
    command(run_refresh, on_study)
    command(run_check, on_study)
    command(run_diagnose, on_study)
    command(run_model, on_study)
    command(run_publish, on_study).add_argument(
        "destination", help="folder that holds the snapshots"
    )
    command(run_report, on_study).add_argument(
        "--snapshot", help="a published snapshot's folder"
    )
    command(run_tables, on_lake)
    sql = command(run_sql, on_lake, showing)
    sql.add_argument("statement")
    sql.add_argument(
        "--buckets",
        type=int,
        metavar="N",
        help="read silver and gold from copies bucketed by title",
    )

    queries = discover_queries()
    listing = "\n".join(
        f"{name}\n    {inspect.getdoc(query)}" for name, query in queries.items()
    )
    query = command(
        run_query,
        showing,
        epilog=listing,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    query.add_argument("data_dir", help="folder of the sources as Parquet")
    query.add_argument(
        "--output",
        help="write the whole result to this new folder instead of showing it",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        return args.run(spark or build_session(), args) or 0
    except (MissingSourceError, MissingTableError, PublicationRefused) as problem:
        log.error("Stopped: %s", problem)
        return 1
