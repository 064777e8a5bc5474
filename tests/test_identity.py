"""Tests for ID reconciliation, catalog crawling and bridge validation, using a synthetic catalog."""

import itertools
import json

import pytest

from reelgap.operators import bridge, lookups, triples, validation
from reelgap.plans.crawl import TableCatalog, crawl_catalog
from reelgap.sources.lookup_log import read_response_log
from reelgap.sources.scratch import materialize
from tests.support import assert_rows, collect_sorted_rows

# title_id -> (crosswalk ID, knowledge graph ID, expected validated ID, expected match method)
TITLES = {
    "tt1": (11, 11, 11, "both"),
    "tt2": (22, 23, 23, "arbitrated"),
    "tt3": (None, None, 33, "found"),
    "tt4": (None, 44, 44, "unvalidated"),
    "tt5": (55, None, 56, "corrected"),
    "tt6": (None, None, None, "none"),
}
CATALOG = {11: "tt1", 22: "tt98", 23: "tt2", 33: "tt3", 44: "tt99", 56: "tt5"}

LOOKUPS = [
    *[(1, "find", title, None, 200) for title in ("tt3", "tt6")],
    *[
        (2, "movie", *task, 200)
        for task in [("tt1", 11), ("tt2", 22), ("tt2", 23), ("tt3", 33), ("tt4", 44)]
    ],
    (2, "movie", "tt5", 55, 404),
    *[(3, "find", title, None, 200) for title in ("tt4", "tt5")],
    (4, "movie", "tt5", 56, 200),
]
LOOKUP_COLUMNS = ("round_no", "kind", "title_id", "requested_id", "http_status")


@pytest.fixture(scope="module")
def export(table):
    return table(
        "title_id string, slug string, tmdb_id bigint",
        *[(title, title, ids[1]) for title, ids in TITLES.items()],
    )


@pytest.fixture(scope="module")
def proposed(table, export):
    links = table(
        "title_id string, tmdb_id bigint",
        *[(title, ids[0]) for title, ids in TITLES.items()],
    )
    return materialize(
        bridge.reconcile_ids(links, links, bridge.clean_bridge_pairs(export))
    )


@pytest.fixture(scope="module")
def catalog(table):
    records = [
        json.dumps({"id": tmdb_id, "external_ids": {"imdb_id": title}})
        for tmdb_id, title in CATALOG.items()
    ]
    return TableCatalog.from_export(
        table("value string", *records, records[0], "not json")
    )


def read_log_lines(log_dir) -> list[str]:
    return sorted(
        line
        for path in log_dir.glob("*.jsonl/part-*")
        for line in path.read_text().splitlines()
    )


def test_crawl_and_validation_resolve_each_case_idempotently(
    spark, tmp_path, proposed, export, catalog
):
    assert_rows(
        crawl_catalog(proposed, export, catalog, str(tmp_path)).select(*LOOKUP_COLUMNS),
        LOOKUPS,
    )
    records = materialize(
        lookups.get_latest_responses(
            lookups.flatten_movies(read_response_log(spark, str(tmp_path)))
        )
    )
    assert records.count() == 6

    validated = materialize(validation.apply_validation(proposed, records))
    assert_rows(
        validated.select("title_id", "tmdb_id", "match_method"),
        [(title, *ids[2:]) for title, ids in TITLES.items()],
    )
    assert collect_sorted_rows(
        validation.select_validated_records(validated, records), "tmdb_id"
    ) == [(11,), (23,), (33,), (56,)]
    assert_rows(validation.apply_validation(validated, records), validated.collect())

    lines_before = read_log_lines(tmp_path)
    states = crawl_catalog(validated, export, catalog, str(tmp_path))
    assert read_log_lines(tmp_path) == lines_before
    assert lookups.pending_lookups(
        lookups.plan_lookups(proposed, export, states), states
    ).isEmpty()


def test_interrupted_crawl_resumes_without_duplicate_lookups(
    tmp_path, proposed, export, catalog
):
    class FlakyCatalog:
        search = staticmethod(catalog.search)
        fetches = itertools.count(1)

        def fetch(self, tasks):
            if next(self.fetches) == 2:
                raise ConnectionError
            return catalog.fetch(tasks)

    with pytest.raises(ConnectionError):
        crawl_catalog(proposed, export, FlakyCatalog(), str(tmp_path), batch_size=2)
    assert_rows(
        crawl_catalog(proposed, export, catalog, str(tmp_path)).select(*LOOKUP_COLUMNS),
        LOOKUPS,
    )
    assert len(read_log_lines(tmp_path)) == len(LOOKUPS)


def test_late_arriving_response_validates_title(table, proposed):
    schema = "title_id string, tmdb_id bigint, imdb_id string"
    first_pass = materialize(validation.apply_validation(proposed, table(schema)))
    second_pass = validation.apply_validation(
        first_pass, table(schema, ("tt4", 40, "tt4"), ("tt4", 44, "tt4"))
    )
    result = second_pass.filter(second_pass["title_id"] == "tt4")
    assert collect_sorted_rows(result, "tmdb_id", "match_method", "n_valid") == [
        (44, "secondary", 2)
    ]


def test_slug_selection_applies_tiebreakers_in_order(table):
    candidates = [
        ("tt1", "dumped"),
        ("tt1", "busy-but-gone"),
        ("tt2", "a-quiet"),
        ("tt2", "busy"),
        ("tt3", "Z"),
        ("tt3", "y"),
    ]
    pairs = bridge.clean_bridge_pairs(
        table(
            "title_id string, slug string, tmdb_id bigint",
            *[(*row, None) for row in candidates],
        )
    )
    films = table("film_id string", "dumped", "a-quiet", "busy", "Z")
    rating_counts = table(
        "slug string, n_ratings bigint",
        ("busy-but-gone", 900),
        ("busy", 2),
        ("a-quiet", 1),
    )
    best_slugs = bridge.best_slug(
        pairs, table("title_id string", "tt1", "tt2", "tt3"), films, rating_counts
    )
    expected = [
        ("tt1", "dumped", True, 0),
        ("tt2", "busy", True, 2),
        ("tt3", "y", False, 0),
    ]
    assert (
        collect_sorted_rows(best_slugs, "title_id", "slug", "in_dump", "n_ratings")
        == expected
    )


@pytest.mark.parametrize("rows_per_shard", [1, 5, triples.ROWS_PER_SHARD])
def test_triples_expand_to_cartesian_product_for_any_shard_size(table, rows_per_shard):
    properties = (
        triples.TITLE_PROPERTY,
        triples.SLUG_PROPERTY,
        triples.CATALOG_PROPERTY,
    )
    subjects = {
        str(sizes): [
            [f"{prop}-{i}" for i in range(size)]
            for prop, size in zip(properties, sizes)
        ]
        for sizes in itertools.product((0, 1, 2, 7), repeat=3)
    }
    statements = [
        (subject, prop, value)
        for subject, value_lists in subjects.items()
        for prop, values in zip(properties, value_lists)
        for value in values * 2
    ]
    graph = table(
        "subject string, property string, value string",
        *statements,
        ("(1, 1, 1)", "P31", "film"),
    )
    expected = [
        (subject, *values)
        for subject, (titles, slugs, ids) in subjects.items()
        for values in itertools.product(titles, slugs, ids or [None])
    ]
    assert_rows(triples.build_bridge_from_triples(graph, rows_per_shard), expected)
