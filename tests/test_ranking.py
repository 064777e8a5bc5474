"""Compare distributed ranks, medians and top-k with reference implementations."""

import random
import statistics

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc

from reelgap.operators import ranking
from tests.support import assert_rows, collect_sorted_rows

# Covers ties, near-equal values in the same range bucket, and widely spread positive and negative values.
VALUE_STRATEGY = st.sampled_from([0.0, 3.5, 3.5000001, 3.5000002, -3.5]) | st.floats(
    -1e9, 1e9
).map(lambda value: value + 0.0)
GROUPED_VALUES_STRATEGY = st.lists(
    st.tuples(st.sampled_from("ab"), VALUE_STRATEGY), min_size=1, max_size=60
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(GROUPED_VALUES_STRATEGY)
@example([("a", 1.0), ("a", 2.0), ("a", 2.0), ("a", 3.0), ("b", 7.0)])
@example([("a", i / 9000) for i in range(-200, 200)] + [("a", 0.0)] * 200)
def test_ranks_and_medians_match_reference(table, rows):
    df = table(
        "id int, grp string, value double",
        *[(row_id, *row) for row_id, row in enumerate(rows)]
    )
    groups = {
        group: [value for row_group, value in rows if row_group == group]
        for group, _ in rows
    }

    def percent_rank(group: str, value: float) -> float:
        return sum(other < value for other in groups[group]) / max(
            len(groups[group]) - 1, 1
        )

    ranked_df = ranking.with_ranks(df, ["grp"], {"value": "pct"})
    assert_rows(
        ranked_df.select("id", "pct"),
        [(row_id, percent_rank(*row)) for row_id, row in enumerate(rows)],
    )
    medians_df = ranking.compute_group_medians(df, ["grp"], "value", "median")
    assert_rows(
        medians_df,
        [
            (group, len(values), statistics.median(values))
            for group, values in groups.items()
        ],
    )


def test_average_rank_assigns_mean_rank_to_ties(table):
    df = table("grp int, value int", (0, 1), (0, 2), (0, 2), (0, 3), (0, None))
    ranked_df = ranking.with_ranks(
        df, ["grp"], {"value": "pct"}, ranking.average_rank()
    )
    assert_rows(
        ranked_df.drop("grp"),
        [(1, 0.25), (2, 0.625), (2, 0.625), (3, 1.0), (None, None)],
    )


def test_z_score_is_null_for_single_row_and_constant_groups(table):
    rows = [
        ("spread", 1.0),
        ("spread", 2.0),
        ("spread", 3.0),
        ("lone", 5.0),
        *[("constant", 0.1)] * 49,
    ]
    scored_df = ranking.with_z_scores(
        table("grp string, value double", *rows).repartition(7), ["grp"], {"value": "z"}
    )
    expected = [
        ("spread", -1.0),
        ("spread", 0.0),
        ("spread", 1.0),
        ("lone", None),
        ("constant", None),
    ]
    assert_rows(scored_df.select("grp", "z").distinct(), expected)


@pytest.mark.parametrize("k", [3, ranking.MAP_SIDE_LIMIT + 5])
def test_top_k_per_group(table, k):
    rows = [
        ("big", value) for value in random.Random(1).sample(range(10**6), 3000)
    ] + [(None, 1), (None, 2)]
    top_k_df = ranking.get_top_k_per_group(
        table("grp string, value int", *rows), ["grp"], [desc("value")], k
    )
    largest = sorted((value for group, value in rows if group), reverse=True)[:k]
    expected = [("big", value, rank) for rank, value in enumerate(largest, start=1)] + [
        (None, 2, 1),
        (None, 1, 2),
    ]
    assert set(collect_sorted_rows(top_k_df)) == set(expected)
