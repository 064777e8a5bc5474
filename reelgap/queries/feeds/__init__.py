"""Parse the sources that arrive as raw lines: the movie lists, the box office feed and the lookup log."""

from pyspark.sql import DataFrame, SparkSession

from reelgap.functions.text import join_values
from reelgap.operators.lookups import RECORD_KEY
from reelgap.plans import bronze, profile, reports, undeclared
from reelgap.plans.study import create_ad_hoc_study
from reelgap.sources.feeds import BOX_OFFICE, NEW_MOVIE_LIST, filter_valid_lines


def read_movie_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both movie list editions into one typed table, quarantining invalid lines with file and line number."""
    editions = (bronze.old_movie_lines, bronze.new_movie_lines)
    study = (
        create_ad_hoc_study(spark, data_dir)
        .sharing(*editions)
        .store(bronze.ml1_movies_rejected, bronze.ml32_movies_rejected)
    )
    old_df, new_df = study.get(*editions)
    return filter_valid_lines(old_df.unionByName(new_df))


def read_box_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all lines of the daily box office feed, typed where valid, and report its totals and top revenue days."""
    study = create_ad_hoc_study(spark, data_dir).sharing(bronze.box_office_lines)
    study.store(profile.revenue_profile, profile.top_revenue_days)
    return study[bronze.box_office_lines].drop("feed", "raw_line")


def load_undeclared_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the two CSV feeds using schema inference, and return the inferred columns and types."""
    study = create_ad_hoc_study(spark, data_dir)
    lines_by_feed = {
        name: study.sources.feed(name) for name in (BOX_OFFICE, NEW_MOVIE_LIST)
    }
    return undeclared.load_undeclared_feeds(study.lake, lines_by_feed, min_share=0.95)


def revenue_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the box office feed's date range, distinct entry and title counts, and total revenue."""
    return create_ad_hoc_study(spark, data_dir)[profile.revenue_profile]


def top_revenue_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three box office entries by revenue."""
    return create_ad_hoc_study(spark, data_dir)[profile.top_revenue_days]


def latest_lookup_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest outcome of each search and fetch in the lookup log, which a crawl uses to resume."""
    states_df = create_ad_hoc_study(spark, data_dir)[bronze.lookup_states]
    return states_df.drop("round_no").withColumn(
        "found_ids", join_values("found_ids", ",")
    )


def pick_certifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog record's Brazilian and US age certifications, preferring theatrical releases."""
    records_df = create_ad_hoc_study(spark, data_dir)[bronze.catalog_records]
    return records_df.select(
        *RECORD_KEY, "cert_br", "cert_br_type", "cert_us", "cert_us_type"
    )


def extract_payload_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog record's genres, keywords, countries, companies, languages and credits, ``|``-delimited."""
    metadata_cols = [
        "genres",
        "keywords",
        "countries",
        "country_names",
        "companies",
        "languages",
    ]
    credit_cols = ["directors", "lead_cast"]
    records_df = create_ad_hoc_study(spark, data_dir)[bronze.catalog_records].select(
        *RECORD_KEY, *metadata_cols, "director", *credit_cols
    )
    return records_df.withColumns(
        {name: join_values(name, "|") for name in metadata_cols + credit_cols}
    )


def audit_record_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the catalog records that match the expected film, and those that have a certification or a country."""
    return create_ad_hoc_study(spark, data_dir)[reports.record_identity]
