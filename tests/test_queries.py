"""Compare the result of every exact query with its reference SQL."""

import inspect

import pytest

from reelgap.queries import lake
from reelgap.queries.registry import (
    discover_queries,
    build_expected_sql,
    find_sql_files,
)
from tests.support import assert_matches_sql, data_dir

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in find_sql_files()]

# Together, these queries run every edge-case row through every rule that could mishandle it.
EDGE_CASE_QUERIES = """
    read_movie_lists read_box_office latest_lookup_state flatten_response_log pick_certifications extract_payload_lists
    title_frame primary_links clean_bridge_pairs best_slug pending_lookups audit_title_identity validate_id_bridge
    validated_metadata attach_countries build_ratings_fact ratings_by_year demographic_fact recover_missing_slugs
    runtime_effect key_profile duplicate_taxonomy audit_raw_sources alias_origin_proxy edition_id_stability
    build_box_office_fact rater_gender_effect
""".split()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, name):
    input_dir = data_dir("sf0.01")
    assert (
        assert_matches_sql(
            QUERIES[name](spark, input_dir), build_expected_sql(name), input_dir
        )
        > 0
    )
