"""Tests for the identity, volume, age and drift summaries against hand-computed results."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import array_repeat, asc, desc, from_json, lit

from reelgap.functions.payload import extract_credits, pluck_names
from reelgap.operators import (
    bridge,
    demographics,
    drift,
    gaps,
    lookups,
    profiling,
    validation,
)
from reelgap.operators.ranking import get_top_k
from reelgap.plans import analysis
from tests.support import assert_rows

TOTALS_SCHEMA = "n_ratings long, n_rated long, rating_tenths long"


@pytest.fixture(scope="module")
def titles(table):
    return table(
        "title_id string, title string, year int, decade int, quartile int, genres string",
        ("tt1", "One", 1990, 1990, 4, "Drama, War"),
        ("tt2", "Two", 1991, 1990, 4, "Drama"),
        ("tt3", "Three", 1992, 1990, 1, "War,Drama"),
        ("tt4", "Four", 2001, 2000, 4, None),
    )


def test_ids_conflict_only_when_both_are_non_null(table, titles):
    ids = [
        ("tt1", 1, 2),
        ("tt2", 3, 3),
        ("tt3", 4, None),
        ("tt4", None, 5),
        ("tt9", 6, 7),
    ]
    candidates = table("title_id string, primary_id long, secondary_id long", *ids)
    assert_rows(
        bridge.find_id_conflicts(candidates, titles), [("tt1", "One", 1990, 1, 2)]
    )


def test_shared_slug_is_reported_for_each_title(table, titles):
    slugs = table(
        "title_id string, slug string, n_ratings long",
        ("tt1", "a", 7),
        ("tt2", "b", 9),
        ("tt3", "a", 7),
    )
    expected = [("a", "tt1", "One", 1990, 7, 2), ("a", "tt3", "Three", 1992, 7, 2)]
    assert_rows(bridge.find_shared_slugs(slugs, titles), expected)


def test_null_imdb_id_is_not_counted_as_mismatch(table):
    records = table(
        "title_id string, imdb_id string, cert_br string, cert_us string, n_countries int",
        ("tt1", "tt1", "12", "PG", 2),
        ("tt2", "tt2", None, "R", 0),
        ("tt3", "tt9", None, None, 1),
        ("tt4", None, None, "G", None),
    ).withColumn("countries", array_repeat(lit("US"), "n_countries"))
    identity_counts = {
        "n_records": 4,
        "n_matching": 2,
        "n_other_film": 1,
        "n_no_identity": 1,
    }
    populated_counts = {"n_cert_br": 1, "n_cert_us": 3, "n_country": 2}
    assert (
        validation.audit_identity(records).first().asDict()
        == identity_counts | populated_counts
    )


def test_title_is_confirmed_only_by_successful_fetch_with_matching_id(table, titles):
    lookup_states = table(
        "kind string, title_id string, http_status int, imdb_id string",
        ("movie", "tt1", 200, "tt9"),
        ("movie", "tt1", 200, "tt1"),
        ("movie", "tt2", 200, "tt1"),
        ("find", "tt3", 200, "tt3"),
        ("movie", "tt4", None, "tt4"),
    )
    assert_rows(
        lookups.find_unconfirmed_titles(titles.select("title_id"), lookup_states),
        [("tt2",), ("tt3",), ("tt4",)],
    )


def test_unmatched_link_has_null_title_type(table):
    links = table(
        "movie_id long, imdb_id string, tmdb_id long",
        (1, "0000001", 5),
        (2, "2", None),
        (3, "0000003", 6),
    )
    basics = table(
        "title_id string, title_type string",
        ("tt0000001", "movie"),
        ("tt0000002", "short"),
    )
    resolved_df = profiling.resolve_link_title_types(links, basics).select(
        "movie_id", "title_type"
    )
    assert_rows(resolved_df, [(1, "movie"), (2, "short"), (3, None)])


def test_total_revenue_includes_duplicates_without_long_overflow(table):
    min_date = date(2000, 1, 2)
    max_date = date(2003, 4, 5)
    large_revenue = 2**62
    rows = [
        ("a", max_date, "One", large_revenue),
        ("a", max_date, "One", large_revenue),
        ("b", min_date, "One", large_revenue),
        ("c", min_date, None, None),
    ]
    entries = table(
        "entry_id string, show_date date, title string, revenue long", *rows
    )
    assert_rows(
        profiling.profile_revenue(entries),
        [(min_date, max_date, 3, 1, 3.0 * large_revenue)],
    )


def test_film_without_valid_ratings_has_zero_volume(table):
    films = table(
        "film_id string, film_name string, release_year int",
        ("a", "A", 1990),
        ("b", "B", 1),
        ("c", "C", 2),
    )
    totals = table(
        f"slug string, {TOTALS_SCHEMA}",
        ("a", 4, 3, 110),
        ("b", 2, 0, None),
        ("unlisted", 1, 1, 50),
    )
    expected = [
        ("a", "A", 1990, 3, 3.667),
        ("b", "B", 1, 0, None),
        ("c", "C", 2, 0, None),
    ]
    assert_rows(profiling.compute_rating_volume(films, totals), expected)


def test_titles_are_counted_by_number_of_platforms(table):
    study = {analysis.title_visibility: table("n_platforms int", 4, 1, 4, 2, 4)}
    assert_rows(analysis.platforms_per_title.derive(study), [(1, 1), (2, 1), (4, 3)])


def test_age_band_includes_users_without_ratings_and_excludes_unknown_users(table):
    user_rows = [(1, "F", 18), (2, "M", 18), (3, None, 18), (4, "F", 99)]
    users = table("user_id long, gender string, age_code int", *user_rows)
    ratings = table("user_id long, rating int", (1, 5), (1, 4), (2, 1), (9, 5))
    expected = [(18, "18-24", 3, 75.0, 1, 3, 3.333), (99, None, 1, 25.0, 1, 0, None)]
    assert_rows(demographics.profile_demographics(users, ratings), expected)


def test_age_band_deviation_uses_overall_mean_not_mean_of_band_means(table):
    cells = [
        ("tt1", 18, "F", 1, 1, 50),
        ("tt1", 18, "M", 2, 2, 70),
        ("tt1", 56, "M", 1, 1, 20),
    ]
    fact = table(
        f"title_id string, age_code int, user_gender string, {TOTALS_SCHEMA}", *cells
    )
    expected = [
        ("tt1", 18, "18-24", 3, 4.0, 3.5, 0.5),
        ("tt1", 56, "56+", 1, 2.0, 3.5, -1.5),
    ]
    assert_rows(demographics.age_band_deviation(fact), expected)


def test_genre_requires_min_titles_with_enough_ratings_in_every_band(table, titles):
    young_rows = [
        ("tt1", 18, "18-24", 10, 0.6),
        ("tt2", 18, "18-24", 90, 0.0),
        ("tt3", 18, "18-24", 10, 0.0),
    ]
    old_rows = [
        ("tt1", 56, "56+", 10, -0.2),
        ("tt2", 56, "56+", 10, -0.4),
        ("tt3", 56, "56+", 9, 3.0),
    ]
    bands = table(
        "title_id string, age_code int, age_band string, n_ratings long, deviation double",
        *young_rows,
        *old_rows,
    )
    old_drama_row = ("Drama", 56, "56+", 2, 20, -0.3)
    assert_rows(
        demographics.compute_age_deviation_by_genre(bands, titles, 2),
        [("Drama", 18, "18-24", 3, 110, 0.2), old_drama_row],
    )
    by_first_genre = demographics.compute_age_deviation_by_genre(
        bands, titles, 2, first_genre_only=True
    )
    assert_rows(by_first_genre, [("Drama", 18, "18-24", 2, 100, 0.3), old_drama_row])


@pytest.fixture(scope="module")
def years(table):
    return table(
        "title_id string, rating_year int, n_ratings long, deviation double",
        ("tt1", 1999, 30, 0.1),
        ("tt2", 2000, 100, 0.5),
        ("tt1", 2000, 29, 9.0),
        ("tt3", 2000, 99, 0.2),
        ("tt4", 2000, 50, 9.0),
    )


def test_yearly_volume_thresholds_are_inclusive(years):
    assert_rows(
        drift.compute_yearly_volume(years), [(1999, 1, 30, 1, 0), (2000, 4, 278, 3, 1)]
    )


def test_drift_curve_excludes_low_volume_and_pre_release_years(years, titles):
    assert_rows(
        drift.compute_drift_curve(years, titles, min_titles=2),
        [(9, True, 2, 0.3), (8, False, 1, None)],
    )


def test_canon_series_excludes_lower_quartiles(table, titles):
    rows = [
        ("tt1", "imdb", 8.0, 1.0),
        ("tt2", "imdb", 7.0, None),
        ("tt3", "imdb", 9.0, 2.0),
        ("tt4", "ml32", 3.0, 0.5),
    ]
    normalized = table(
        "title_id string, platform string, rating double, z double", *rows
    )
    assert_rows(
        gaps.compute_canon_series(normalized, titles),
        [(1990, "imdb", 2, 7.5, 1.0), (2000, "ml32", 1, 3.0, 0.5)],
    )


def test_dispersion_includes_canon_titles_in_both_scopes(table, titles):
    rows = [
        (title, "imdb", "ml32", gap)
        for title, gap in {"tt1": 1.0, "tt2": 3.0, "tt3": 5.0, "tt4": 0.0}.items()
    ]
    divergence = table(
        "title_id string, platform_a string, platform_b string, gap_z double", *rows
    )
    expected = [
        ("all", "imdb", "ml32", 1990, 3, 2.0),
        ("canon", "imdb", "ml32", 1990, 2, math.sqrt(2)),
    ]
    assert_rows(
        gaps.compute_pair_dispersion(divergence, titles, min_titles=2), expected
    )


def test_top_k_is_sorted_with_nulls_last(table):
    daily_revenue = table(
        "day string, revenue int", ("d", 5), ("a", None), ("c", 9), ("b", 5), ("e", 1)
    )
    assert [
        row.day
        for row in get_top_k(daily_revenue, [desc("revenue"), asc("day")], 3).collect()
    ] == ["c", "b", "d"]


def test_unnamed_cast_members_count_toward_lead_limit_and_duplicates_are_kept(table):
    cast = '[{"name": "A"}, {"name": ""}, {}, null, {"name": "A"}, {"name": "B"}]'
    crew = '[{"job": "Writer", "name": "W"}, {"job": "Director"}, {"job": "Director", "name": "D"}]'
    payloads = table("payload string", f'{{"cast": {cast}, "crew": {crew}}}', "{}")
    credits = from_json(
        "payload",
        "cast array<struct<name string>>, crew array<struct<job string, name string>>",
    )
    names = payloads.select(
        pluck_names(credits["cast"]), *extract_credits(credits).values()
    )
    assert_rows(names, [(["A", "A", "B"], "D", ["D"], ["A", "A"]), ([], None, [], [])])
