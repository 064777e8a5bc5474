"""Each injected fault must fail its corresponding integrity checks and no others."""

import pytest
from pyspark.sql.functions import expr

from reelgap.operators import integrity, quality, reconciliation
from reelgap.settings import Settings
from tests.support import assert_rows, collect_sorted_rows

# SELECT expressions for a single-title lake that passes every check.
VALID_ROWS = {
    "titles": """'t' title_id, 1999 year, 1990 decade, 0.0D popularity_pct,
        1 n_countries, 'US' sole_country, true has_us""",
    "countries": "'t' title_id, 'US' country",
    "bridge": "'t' title_id, 'found' match_method",
    "metadata": "'t' title_id, 't' imdb_id, string(null) class_br",
    "fact": """'t' title_id, explode(array('imdb', 'tmdb')) platform, 10.0D rating, 1.0D scale_min, 10.0D scale_max,
        1 n_votes, current_date() collected_on, 'cumulative' measure_kind""",
    "demographic": """'t' title_id, int(null) age_code, 'F' user_gender,
        1 n_ratings, 5.0D mean_rating, 'window' measure_kind""",
    "panel": "'t' title_id",
    "normalized": "30 n_votes, 0.0D z, 1.0D pct",
    "pairs": "'t' title_id, 'a' platform_a, 'b' platform_b, 1.0D z_a, 3.0D z_b, 2.0D gap_z",
    "drift": "1 n_ratings, 1995 rating_year",
    "gradient": "explode(sequence(1, 7)) age_code",
}


def override_columns(**expressions):
    return lambda df: df.withColumns(
        {name: expr(expression) for name, expression in expressions.items()}
    )


def duplicate_rows(condition="true"):
    return lambda df: df.union(df.filter(condition))


VIOLATION_CASES = [
    ({}, set()),
    (
        {
            "titles": override_columns(decade="1980", popularity_pct="double(null)"),
            "gradient": duplicate_rows("age_code = 1"),
        },
        {3, 4, 26},
    ),
    (
        {
            "titles": override_columns(sole_country="string(null)", has_us="false"),
            "bridge": override_columns(match_method="'conflict'"),
        },
        {5, 6, 9},
    ),
    (
        {
            "titles": duplicate_rows(),
            "metadata": duplicate_rows(),
            "pairs": duplicate_rows(),
        },
        {2, 8, 10, 18, 23},
    ),
    (
        {
            "countries": duplicate_rows(),
            "fact": duplicate_rows("platform = 'tmdb'"),
            "demographic": duplicate_rows(),
        },
        {6, 7, 13, 19, 21},
    ),
    (
        {
            "metadata": override_columns(imdb_id="'x'", class_br="'PG'"),
            "fact": override_columns(title_id="'x'", rating="0.9D"),
        },
        {10, 11, 12, 15},
    ),
    (
        {
            "fact": override_columns(
                platform="replace(platform, 't', 'x')",
                n_votes="0",
                measure_kind="'window'",
            )
        },
        {14, 16, 17},
    ),
    (
        {
            "demographic": override_columns(mean_rating="0.5D"),
            "normalized": override_columns(z="double('nan')"),
            "pairs": override_columns(z_a="0D"),
        },
        {20, 22, 24},
    ),
    (
        {
            "drift": override_columns(rating_year="2024"),
            "titles": lambda df: df.limit(0),
        },
        {1, 8, 12, 18, 25},
    ),
]


def test_violation_cases_cover_all_checks():
    assert set().union(*[failing for _, failing in VIOLATION_CASES]) == set(
        range(1, 27)
    )


@pytest.mark.parametrize(
    ("faults", "failing"),
    VIOLATION_CASES,
    ids=[str(sorted(failing)) for _, failing in VIOLATION_CASES],
)
def test_injected_faults_fail_only_expected_checks(spark, faults, failing):
    tables = {
        name: spark.sql(f"SELECT {columns}") for name, columns in VALID_ROWS.items()
    }
    tables |= {
        name: inject_fault(tables[name]) for name, inject_fault in faults.items()
    }
    settings = Settings(min_frame_titles=1)
    checks = [
        *integrity.build_dimension_checks(
            tables["titles"],
            tables["countries"],
            tables["bridge"],
            tables["metadata"],
            settings,
        ),
        *integrity.build_fact_checks(
            tables["fact"],
            tables["demographic"],
            tables["titles"],
            tables["panel"],
            settings,
        ),
        *integrity.build_gold_checks(
            tables["normalized"],
            tables["pairs"],
            tables["drift"],
            tables["gradient"],
            settings,
        ),
    ]
    results = collect_sorted_rows(
        quality.run_checks(checks), "check_no", "passed", "all_passed"
    )
    assert sorted(results) == [
        (check_no, check_no not in failing, not failing) for check_no in range(1, 27)
    ]


def test_row_count_check_requires_a_bound(table):
    with pytest.raises(ValueError, match="either"):
        quality.check_row_count(table("key int"))


def test_reconciliation_detects_mismatched_scores_nulls_and_unmatched_rows(table):
    schema = "title_id string, platform string, rating double, n_votes int, z double, pct double"
    expected = [
        ("tt1", "p", 1.0, 30, -1.0, 0.0),
        ("tt2", "p", 1.0, 30, -1.0, 0.0),
        ("tt3", "p", 2.0, 30, 0.0, 0.5),
        ("tt4", "p", 3.0, 30, 1.0, 0.75),
        ("tt5", "p", 3.0, 30, 1.0, 0.75),
        ("tt1", "q", 5.0, 30, None, 0.0),
    ]
    fact_df = table(schema, *expected, ("few", "p", 9.0, 29, None, None)).drop(
        "z", "pct"
    )
    recomputed_df = reconciliation.implied_normalized(fact_df, min_ratings=30)
    assert_rows(recomputed_df, expected)

    corrupted_rows = [
        ("tt1", "p", 1.0, 30, -0.5, 0.0),
        ("tt2", "p", 1.0, 30, None, 0.0),
        ("stray", "p", 2.0, 30, 0.0, 0.5),
    ]
    comparison_df = quality.compare_measures(
        table(schema, *corrupted_rows, *expected[3:]),
        recomputed_df,
        ["title_id", "platform"],
        ["z"],
    )
    assert_rows(comparison_df, [(5, 1, 1, 2, 0.5)])
