"""Tests for the study's findings and coverage reports, using small synthetic inputs and hand-computed results."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import lit

from reelgap.operators import (
    demographics,
    divergence,
    frame,
    gaps,
    metadata,
    visibility,
)
from tests.support import assert_rows, collect_sorted_rows

CELLS_SCHEMA = "decade int, quartile int, gap_z double"


def test_frame_bounds_are_inclusive_and_ties_share_a_rank(table):
    titles = [
        ("a", 1930, 5000),
        ("b", 1939, 5000),
        ("c", 1935, 6000),
        ("d", 1935, 7000),
        ("e", 1935, 8000),
    ]
    titles += [
        ("lone", 2023, 9000),
        ("early", 1929, 9000),
        ("late", 2024, 9000),
        ("few", 1935, 4999),
    ]
    titles += [("undated", None, 9000)]
    unused_cols = dict.fromkeys(
        [
            "primary_title",
            "original_title",
            "runtime_minutes",
            "genres",
            "average_rating",
        ],
        lit(0),
    )
    movies = table(
        "title_id string, start_year int, num_votes int", *titles
    ).withColumns(unused_cols)
    ranked = frame.rank_by_popularity(frame.select_frame(movies)).select(
        "title_id", "popularity_pct", "quartile"
    )
    assert_rows(
        ranked,
        [
            ("a", 0.0, 1),
            ("b", 0.0, 1),
            ("c", 0.5, 3),
            ("d", 0.75, 4),
            ("e", 1.0, 4),
            ("lone", 0.0, 1),
        ],
    )


def test_pair_divergence_uses_common_titles_with_at_least_30_ratings(table):
    rows_a = [("x", 1.0, 30), ("y", 2.0, 30), ("z", 3.0, 30), ("thin", 9.0, 30)]
    rows_b = [("x", 8.0, 30), ("y", 4.0, 30), ("z", 6.0, 30), ("thin", 1.0, 29)]
    rows = [("a", *row) for row in rows_a] + [("b", *row) for row in rows_b]
    pairs = divergence.build_platform_pairs(
        table("platform string, title_id string, rating double, n_votes int", *rows)
    )
    scores = divergence.pair_divergence(pairs).select(
        "title_id", "z_a", "z_b", "gap_z", "gap_pct"
    )
    assert_rows(
        scores,
        [
            ("x", -1.0, 1.0, 2.0, 1.0),
            ("y", 0.0, -1.0, -1.0, -0.5),
            ("z", 1.0, 0.0, -1.0, -0.5),
        ],
    )


def test_cell_requires_30_titles_and_null_gaps_are_counted_but_not_averaged(table):
    rows = (
        [(1990, 4, 1.0)] * 15
        + [(1990, 4, -1.0)] * 14
        + [(1990, 4, None)]
        + [(1990, 1, 5.0)] * 29
    )
    cells = gaps.compute_gap_by_cell(table(CELLS_SCHEMA, *rows))
    assert_rows(cells, [(1990, 4, 30, 1 / 29)])
    assert_rows(gaps.pivot_gap_by_quartile(cells), [(1990, None, None, None, 1 / 29)])


def test_controlled_gap_subtracts_cell_mean_regardless_of_cell_size(table):
    rows = [
        (1990, 1, 1.0),
        (1990, 1, 3.0),
        (1990, 1, None),
        (1990, 2, 7.0),
        (2000, 1, 5.0),
    ]
    expected = [
        (*row, residual) for row, residual in zip(rows, [-1.0, 1.0, None, 0.0, 0.0])
    ]
    assert_rows(gaps.with_controlled_gap(table(CELLS_SCHEMA, *rows)), expected)


def test_runtime_bins_include_their_upper_bound(table):
    rows = [
        (89, 1.0, 0.5),
        (90, 1.0, 0.0),
        (120, 3.0, 4.0),
        *[(minutes, 9.0, 9.0) for minutes in (0, 10_001, None)],
    ]
    effects = gaps.runtime_effect(
        table("runtime int, gap_z double, gap_controlled double", *rows)
    )
    expected_short = [
        ("short", "raw", 1, 1.0, None),
        ("short", "controlled", 1, 0.5, None),
    ]
    assert_rows(
        effects,
        [
            *expected_short,
            ("medium", "raw", 2, 2.0, 1.96),
            ("medium", "controlled", 2, 2.0, 3.92),
        ],
    )


def test_origin_effect_requires_100_titles(table):
    origins = ["FR"] * 100 + [None] * 100 + ["DE"] * 99
    controlled = table(
        "title_id int, gap_controlled double", *[(i, i % 2 * 2.0) for i in range(299)]
    )
    effects = gaps.compute_origin_effect(
        controlled, table("title_id int, origin string", *enumerate(origins))
    )
    assert_rows(
        effects, [("FR", 100, 1.0, math.sqrt(100 / 99), 0.196 * math.sqrt(100 / 99))]
    )


def test_cube_counts_multi_genre_titles_once_per_cell(table):
    pair_schema = "title_id int, platform_a string, platform_b string, gap_z double"
    pairs = table(pair_schema, (1, "a", "b", 1.0), (2, "a", "b", 3.0))
    title_schema = "title_id int, decade int, origin string, genres string"
    titles = table(
        title_schema, (1, 1990, "US", "Drama, Drama,War"), (2, 1990, None, None)
    )
    shared_cells = [
        ("a", "b", decade, "(all)", "(all)", 2, 2.0, math.sqrt(2))
        for decade in ("1990", "(all)")
    ]
    assert_rows(gaps.build_disagreement_cube(pairs, titles, min_titles=2), shared_cells)
    cells = collect_sorted_rows(
        gaps.build_disagreement_cube(pairs, titles, min_titles=1),
        "decade",
        "origin",
        "genre",
        "n_titles",
    )
    # Four decade/origin groupings per title, times three and two genre slices, minus the two shared cells.
    assert len(cells) == 4 * 3 + 4 * 2 - 2
    assert {("1990", "US", "Drama", 1), ("(all)", "unknown", "unknown", 1)} < set(cells)


def test_gender_effect_weights_raters_equally(table):
    women = [(1, 25, "F", 1.0)] * 9 + [(2, 25, "F", -0.5), (2, 25, "F", 0.5)]
    men = [
        (3, 25, "M", -1.0),
        (4, 25, "M", -1.0),
        (5, None, "M", 2.0),
        (6, 25, "m", 9.0),
        (7, 18, None, 9.0),
    ]
    large_group = [(100 + i, 35, "FM"[i % 2], 0.0) for i in range(60)]
    centered = table(
        "user_id int, age_code int, user_gender string, deviation double",
        *women,
        *men,
        *large_group,
    )
    expected = [
        (25, "25-34", 2, 2, True, 1.5, 0.98),
        (None, None, 0, 1, True, None, None),
    ]
    assert_rows(
        demographics.compute_rater_gender_effect(centered),
        [*expected, (35, "35-44", 30, 30, False, 0.0, 0.0)],
    )


def test_visibility_is_zero_for_film_missing_from_platform(table):
    votes = [
        (1, "a", 2000),
        (1, "b", 5),
        (2, "a", 1000),
        (3, "a", 1000),
        (3, "b", 10),
        (4, "a", 100),
        (4, "b", 9),
    ]
    fact = table("title_id int, platform string, n_votes int", *votes)
    ratios = visibility.compute_visibility_ratio(fact, ["a", "b"], "a", "b")
    assert collect_sorted_rows(ratios, "title_id", "visibility") == [
        (1, 2.5),
        (2, 0.0),
        (3, 10.0),
        (4, 90.0),
    ]
    title_schema = (
        "title_id int, decade int, quartile int, n_countries int, sole_country string"
    )
    titles = table(
        title_schema,
        *[(title_id, 1990, 4, 2, None) for title_id in (1, 2, 3)],
        (4, 1990, 4, 1, "FR"),
    )
    medians = visibility.visibility_profile(
        visibility.assign_visibility_strata(ratios, titles), min_origin_titles=3
    )
    assert_rows(
        medians, [("cell", "1990-4", 4, 6.25), ("origin", "coproduction", 3, 2.5)]
    )


@pytest.fixture
def population(table):
    votes = {"a": 100_000, "b": 25_000, "c": 25_000, "d": 24_999, "e": 5000}
    rows = [
        (key, key.upper(), 1995, 1990, count, 4 if key < "c" else 1)
        for key, count in votes.items()
    ]
    return table(
        "title_id string, title string, year int, decade int, num_votes int, quartile int",
        *rows,
    )


@pytest.fixture
def slugs(table):
    rows = [
        ("a", "s-a", True, 100),
        ("b", "s-b", True, 30),
        ("c", "s-c", True, 29),
        ("d", "s-d", False, 0),
    ]
    return table(
        "title_id string, slug string, in_dump boolean, n_ratings bigint", *rows
    )


def test_stratum_requires_30_single_country_films_and_us_is_not_its_own_coproducer(
    table,
):
    country_lists = (
        [["US"]] * 30
        + [["FR"]] * 30
        + [["DE"]] * 29
        + [["US", "FR"], ["FR", "US"], ["FR", "DE"], [], None]
    )
    records = table("countries array<string>", *country_lists)
    assert_rows(
        metadata.compute_country_strata(records),
        [("US", 32, 30, 0, 2, 93.8), ("FR", 33, 30, 2, 1, 90.9)],
    )
    assert_rows(
        metadata.get_top_countries(records, records, k=2),
        [("FR", 33, 30, 35.1), ("US", 32, 30, 34.0)],
    )


def test_metadata_coverage_is_relative_to_full_population(table, population):
    records = table(
        "title_id string, tmdb_id int, countries array<string>, cert_br string, class_br string, cert_br_type int, "
        "cert_us string",
        ("a", 1, ["FR"], "Livre", "L", 3, "PG"),
        ("b", 2, ["FR", "US"], "e 12", "12", 4, None),
        ("c", 3, ["FR", "DE"], "?", None, 3, "R"),
        ("d", 4, [], None, None, None, "R"),
    )
    coverage = (5, 4, 3, 1, 3, 2, 1, 3, 1, 80.0, 60.0, 40.0, 60.0)
    assert_rows(
        metadata.metadata_coverage(population, records),
        [("all", *coverage), ("1990", *coverage)],
    )
    assert_rows(
        metadata.compute_certification_distribution(records),
        [("L", 0, 1, 1, 50.0), ("12", 12, 1, 0, 50.0)],
    )
    assert_rows(metadata.count_rejected_certifications(records), [("?", 1)])
    origins = metadata.attach_countries(
        population, metadata.explode_countries(records)
    ).select("title_id", "origin")
    assert_rows(
        origins,
        [
            ("a", "FR"),
            ("b", "coproduction_us"),
            ("c", "coproduction_other"),
            ("d", None),
            ("e", None),
        ],
    )
