"""Tests for raw source profiling, using small synthetic inputs and hand-computed expected values."""

from decimal import Decimal

import pytest

from reelgap.operators import aliases, audit, calibration, matching, profiling
from tests.support import assert_rows, collect_sorted_rows

LINKS_SCHEMA = "movie_id bigint, imdb_id string, tmdb_id bigint"


@pytest.fixture
def movies(table):
    return table(
        "title_id string, original_title string, start_year int, is_adult boolean, average_rating decimal(3,1), "
        "num_votes int",
        ("tt0000001", "Ran", 1920, False, Decimal("8.0"), 5000),
        ("tt0000002", "Twin", 1929, True, Decimal("7.5"), 4999),
        ("tt0000003", "Late", 2027, None, Decimal("6.0"), 1000),
        ("tt0000004", "Early", 1919, False, Decimal("5.0"), 999),
        ("tt0000005", "Undated", None, False, Decimal("4.0"), 99),
    )


@pytest.fixture
def ratings(table):
    rows = [
        ("ann", "ran", Decimal(4)),
        ("ann", "ran", Decimal(4)),
        ("bo", "ran", None),
        (None, "RAN", Decimal("0.5")),
    ]
    return table("user string, film string, rating decimal(2,1)", *rows)


def test_vote_threshold_includes_its_own_band_and_higher_bands(movies):
    expected_bands = [
        ("c. 5k-25k", 1, 1, 8.0, None),
        ("d. 1k-5k", 2, 3, 6.75, 1.06),
        ("e. 100-1k", 1, 4, 5.0, None),
    ]
    assert_rows(
        calibration.compute_threshold_calibration(movies),
        [*expected_bands, ("f. <100", 1, 5, 4.0, None)],
    )
    assert_rows(
        calibration.compute_adult_share(movies, 5000), [(True, 1, 0), (False, 2, 1)]
    )


def test_decade_profile_has_counts_from_1900_and_statistics_from_1920(movies):
    expected_decades = [
        (1920, 2, 2, 1, 0, 0, 7.75, 5000, 4999.5),
        (2020, 1, 1, 0, 0, 0, 6.0, 1000, 1000.0),
    ]
    assert_rows(
        calibration.profile_decades(movies),
        [*expected_decades, (1910, 1, 0, 0, 0, 0, None, None, None)],
    )


def test_movie_requires_search_unless_any_link_has_tmdb_id(table, movies):
    links_df = table(
        LINKS_SCHEMA, (1, "1", None), (2, "0000001", 11), (3, "2", None), (4, "4", 44)
    )
    assert ("all 1k+", 3, 2, 1, 2, 66.7, 33.3) in collect_sorted_rows(
        calibration.compute_crosswalk_coverage(movies, links_df)
    )


def test_origin_is_inferred_only_when_one_region_matches_original_title(table, movies):
    rows = [
        (1, "RAN", "JP", 0),
        (1, "Ran", "JP", 0),
        (1, "Ran", None, 1),
        (1, "Chaos", "US", 0),
    ]
    rows += [
        (2, "Twin", "NA", 1),
        (2, "twin", "JP", 0),
        (3, "Tard", "FR", None),
        (9, "Unknown", "JP", 1),
    ]
    schema = "title_id string, title string, region_code string, is_original int, language_code string"
    akas_df = table(
        schema, *[(f"tt000000{title_no}", *rest, None) for title_no, *rest in rows]
    )
    expected = [
        ("tt0000001", 2, True, True, 1, "JP", "JP"),
        ("tt0000002", 2, False, True, 2, "JP,NA", "ambiguous: 2"),
        ("tt0000003", 1, False, False, 0, "", None),
    ]
    assert_rows(aliases.infer_origin_from_aliases(akas_df, movies), expected)
    assert_rows(
        aliases.top_regions(akas_df, movies, k=2), [("JP", 2, 40.0), ("FR", 1, 20.0)]
    )
    assert_rows(aliases.original_alias_completeness(akas_df, movies), [(2, 1, 0)])


def test_audit_counts_duplicates_orphans_and_implausible_movies(table, movies, ratings):
    rules = {"repeat_rule": "repeat", "orphan_rule": "orphan"}
    findings_df = audit.audit_ratings(
        ratings, table("film string", "ran"), key="film", other_key="user", **rules
    )
    assert_rows(findings_df, [("repeat", 4, 1), ("orphan", 4, 1)])
    assert_rows(
        audit.audit_votes(table("title_id string", "tt0000001", "gone"), movies),
        [("imdb_no_title", 2, 1)],
    )
    violated_rules = ("no_year", "early_year", "future_year", "adult")
    assert_rows(audit.audit_movies(movies), [(rule, 5, 1) for rule in violated_rules])


def test_ratings_profile_ignores_null_users_and_null_ratings(table, ratings):
    profile_df = profiling.profile_ratings(
        ratings, "user", "film", table("film string", "ran")
    )
    assert_rows(profile_df, [(4, 2, 2, 1, 0.5, 4.0, 2.833, 1)])
    histogram_df = profiling.volume_histogram(
        table("n_ratings bigint", 9, 10, 29, 30, 1000)
    )
    assert_rows(
        histogram_df,
        [
            ("e. <10", 1, 9),
            ("d. 10-30", 2, 39),
            ("c. 30-100", 1, 30),
            ("a. 1000+", 1, 1000),
        ],
    )


def test_duplicate_keys_are_counted_and_classified(table):
    rows = [
        ("tt1", "a", 1),
        ("tt1", "b", 2),
        ("tt2", "c", 3),
        ("tt2", "c", None),
        ("TT2", "c", 3),
        (None, "d", 4),
    ]
    export_df = table("title_id string, slug string, tmdb_id int", *rows, rows[-1])
    assert_rows(
        profiling.profile_key(export_df, ["title_id"], "^tt"), [(7, 2, 3, 2, 1)]
    )
    assert_rows(
        profiling.profile_key(export_df, ["title_id", "slug"]), [(7, 2, 5, 4, None)]
    )
    classified_df = profiling.classify_duplicates(
        export_df, "title_id", {"slug": "slug", "tmdb_id": "id"}
    )
    assert_rows(classified_df, [("slug_and_id", 1, 2, "tt1"), ("same", 1, 2, "tt2")])


def test_title_matches_most_rated_film_with_same_name_and_year(table, movies):
    films = [
        ("ran-b", "RAN", 1920, 40),
        ("ran-a", "Ran", 1920, 40),
        ("ran", "Ran", 1920, 5),
        ("twin", "Twin", 1930, 9),
    ]
    films += [("undated", "Undated", None, 1)]
    volumes_df = table(
        "film_id string, film_name string, release_year int, n_ratings int", *films
    )
    matched_df = matching.match_title_year(
        movies, volumes_df, "original_title", "start_year"
    )
    assert_rows(
        matched_df.select("n_candidates", "proposed_slug", "n_ratings"),
        [(3, "ran-a", 40), *[(0, None, 0)] * 4],
    )


def test_old_ids_are_traced_through_new_edition_to_movies(table, movies):
    old_df = table(
        "movie_id bigint, title string", (1, "Ran"), (2, "Twin"), (3, None), (4, "Gone")
    )
    new_df = table(
        "movie_id bigint, title string",
        (1, "Ran"),
        (2, "twin"),
        (3, None),
        (5, "Added"),
    )
    links_df = table(LINKS_SCHEMA, (1, "1", 0), (2, "9", 0))
    coverage_df = matching.trace_id_coverage(
        matching.compare_versions(old_df, new_df), links_df, movies
    )
    assert_rows(matching.edition_summary(coverage_df), [(4, 2, 1, 1, 2, 1)])


def test_audit_repartitions_by_rating_count_before_aggregating_pairs(
    spark, table, monkeypatch
):
    monkeypatch.setattr(audit, "PAIRS_PER_TASK", 10)
    # Each film has 250 ratings with a null user, spread across all partitions, and 250 from 50 distinct users.
    user_expr = "IF(id % 4 < 2, NULL, id DIV 4 % 50) AS user"
    ratings_df = spark.range(0, 1000, numPartitions=4).selectExpr(
        "id % 2 AS film", user_expr
    )
    rules = {"repeat_rule": "repeat", "orphan_rule": "orphan"}
    findings_df = audit.audit_ratings(
        ratings_df, table("film bigint", 0), key="film", other_key="user", **rules
    )
    plan = findings_df._jdf.queryExecution().executedPlan().toString()
    exchange_line, _, upstream_plan = plan[
        plan.rindex("Exchange hashpartitioning(film") :
    ].partition("\n")
    assert ", 101)" in exchange_line and "Aggregate" not in upstream_plan
    assert_rows(findings_df, [("repeat", 1000, 1000 - 2 * 51), ("orphan", 1000, 500)])
