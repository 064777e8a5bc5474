"""Lake pipeline stages and their downstream jobs. Each writes its tables and returns its primary output."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelgap.functions.text import join_values
from reelgap.operators.bridge import AMBIGUITY_FLAGS
from reelgap.operators.facts import FACT_COLUMNS
from reelgap.operators.lookups import SCALAR_FIELDS, RECORD_KEY
from reelgap.operators.metadata import COUNTRY_COLUMNS
from reelgap.operators.reshape import create_small_dataframe, count_table_rows
from reelgap.operators.validation import list_valid_ids
from reelgap.plans import analysis, bronze, gold, silver, snapshots, stages
from reelgap.plans.study import Study, create_ad_hoc_study
from reelgap.session import run_concurrently
from reelgap.sources.scratch import new_scratch_path

# Snapshot tables, keyed by the name of the query that returns their rows.
PUBLISHED_TABLES = {
    "attach_countries": silver.titles,
    "title_countries": silver.title_countries,
    "validate_id_bridge": silver.id_bridge,
    "validated_metadata": silver.title_metadata,
    "build_ratings_fact": silver.ratings_fact,
    "demographic_fact": silver.demographic_fact,
    "normalize_ratings": gold.normalized_ratings,
    "build_pair_divergence": gold.pair_divergence,
    "rating_drift": gold.rating_drift,
    "age_band_deviation": gold.age_band_deviation,
    "age_gradient": gold.age_gradient,
    "build_coverage_reports": gold.coverage_funnel,
    "coverage_crosstab": gold.coverage_crosstab,
    "most_voted_coverage": gold.most_voted_coverage,
    "build_metadata_reports": gold.metadata_coverage,
    "top_countries": gold.top_countries,
    "certification_distribution": gold.certification_distribution,
    "arbitrate_id_conflicts": gold.id_arbitration,
}


def _create_full_study(spark: SparkSession, data_dir: str) -> Study:
    shared_tables = (
        silver.title_frame,
        silver.best_slug,
        silver.proposed_bridge,
        silver.movie_titles,
        bronze.catalog_records,
    )
    return create_ad_hoc_study(spark, data_dir).sharing(*shared_tables)


def build_id_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the title frame and map each title to its slug and catalog ID, recording the source of the ID."""
    bridge = create_ad_hoc_study(spark, data_dir).store(*stages.BRIDGE)[
        silver.proposed_bridge
    ]
    return bridge.select(
        "title_id", "tmdb_id", "slug", "match_method", *AMBIGUITY_FLAGS
    )


def flatten_response_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest successful response per title and catalog ID as typed columns; fail if there are none."""
    records = create_ad_hoc_study(spark, data_dir).store(*stages.FLATTEN)[
        bronze.catalog_records
    ]
    return records.select(
        *RECORD_KEY,
        "imdb_id",
        "title",
        "original_title",
        "release_date",
        *SCALAR_FIELDS,
        "captured_at"
    )


def validate_id_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored bridge with catalog-confirmed IDs and return both the new and previous values."""
    study = (
        create_ad_hoc_study(spark, data_dir)
        .sharing(bronze.catalog_records)
        .store(silver.proposed_bridge, *stages.VALIDATE)
    )
    bridge = study[silver.id_bridge].join(
        list_valid_ids(study[bronze.catalog_records]), "title_id", "left"
    )
    valid_ids = join_values("valid_ids", ",").alias("valid_ids")
    return bridge.select(
        "title_id",
        "tmdb_id",
        "slug",
        "match_method",
        "previous_id",
        "previous_method",
        "n_valid",
        valid_ids,
    )


def attach_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add production countries to the stored title dimension, treating co-productions as a separate origin."""
    study = create_ad_hoc_study(spark, data_dir).store(
        silver.title_frame, silver.title_countries, silver.titles
    )
    return study[silver.titles].select(
        "title_id", "year", "decade", "popularity_pct", *COUNTRY_COLUMNS
    )


def build_ratings_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the four platforms into one row per title and platform; also write the country and demographic tables."""
    study = (
        create_ad_hoc_study(spark, data_dir)
        .sharing(silver.slug_totals, silver.title_metadata)
        .store(*stages.FACTS)
    )
    return study[silver.ratings_fact].select(*FACT_COLUMNS)


def build_coverage_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the frame titles remaining at each step of the funnel to usable Letterboxd ratings, at three grains."""
    return create_ad_hoc_study(spark, data_dir).store(*stages.COVERAGE)[
        gold.coverage_funnel
    ]


def build_metadata_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frame's country and age rating coverage, overall and per decade."""
    return (
        create_ad_hoc_study(spark, data_dir)
        .sharing(silver.title_metadata)
        .store(*stages.METADATA)[gold.metadata_coverage]
    )


def build_pair_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating divergence per title and platform pair; also write the drift and age effect tables."""
    return (
        create_ad_hoc_study(spark, data_dir)
        .sharing(silver.movie_titles)
        .store(*stages.DIVERGENCE)[gold.pair_divergence]
    )


def publish_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to publish with the production minimum frame size and with a minimum of 1; return row counts for each."""
    study = _create_full_study(spark, data_dir).store(*PUBLISHED_TABLES.values())
    table_rows = [(table.layer, name) for name, table in PUBLISHED_TABLES.items()]
    tables_df = create_small_dataframe(
        spark, table_rows, "layer string, table_name string"
    )

    def try_publish(min_titles: int) -> DataFrame:
        result = tables_df.select(lit(min_titles).alias("min_titles"), "*")
        settings = replace(study.settings, min_frame_titles=min_titles)
        try:
            snapshot_lake = snapshots.publish_snapshot(
                study, new_scratch_path(spark, "snapshots"), settings
            ).lake
        except snapshots.PublicationRefused:
            return result.withColumns(
                {"published": lit(False), "row_count": lit(None).cast("bigint")}
            )
        row_counts = count_table_rows(
            {
                name: snapshot_lake.table(t.layer, t.name).read()
                for name, t in PUBLISHED_TABLES.items()
            }
        )
        return result.join(row_counts, "table_name").select(
            *result.columns, lit(True).alias("published"), "row_count"
        )

    standard_result, lenient_result = run_concurrently(
        spark, try_publish, [study.settings.min_frame_titles, 1]
    )
    return standard_result.unionByName(lenient_result)


def analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all analysis outputs from views over the stored tables and return the decade-by-quartile gap table."""
    lake = _create_full_study(spark, data_dir).store(*PUBLISHED_TABLES.values()).lake
    return analysis.build_analysis_report(lake, findings=lake)[analysis.gap_table]
