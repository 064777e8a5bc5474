"""Tests for connected components against a pure-Python reference implementation."""

import random

from reelgap.operators import clusters
from tests.support import assert_rows


def reference_connected_components(edges: list[tuple[int, int]]) -> dict[int, int]:
    components: dict[int, set[int]] = {}
    for high, low in edges:
        merged = components.get(high, {high}) | components.get(low, {low})
        components.update(dict.fromkeys(merged, merged))
    return {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }


def test_path_star_and_random_graphs_converge_in_few_iterations(table, monkeypatch):
    rng = random.Random(3)
    shuffled_nodes = rng.sample(range(1000, 1300), 300)
    pairs = [
        *zip(range(300), range(1, 301)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *[(2500, leaf) for leaf in range(2300, 2700)],
        *[(rng.randrange(3000, 3200), rng.randrange(3000, 3200)) for _ in range(130)],
    ]
    edges = [(max(pair), min(pair)) for pair in pairs * 2 if pair[0] != pair[1]]

    materialize_calls = []
    original_materialize = clusters.materialize
    monkeypatch.setattr(
        clusters,
        "materialize",
        lambda *args: materialize_calls.append(1) or original_materialize(*args),
    )
    assert_rows(
        clusters.find_connected_components(table("high int, low int", *edges)),
        list(reference_connected_components(edges).items()),
    )
    assert len(materialize_calls) <= 14


def test_slugs_and_catalog_ids_are_distinct_node_types(table):
    rows = [
        ("tt0000002", "7", None),
        ("tt0000003", "A", 7),
        ("tt0000004", "a", None),
        ("nm1", "7", 7),
        ("tt0000005", None, None),
    ]
    export_df = table("title_id string, slug string, tmdb_id bigint", *rows)
    links_df = table(
        "movie_id bigint, imdb_id string, tmdb_id bigint", (1, "1", 7), (2, "x", 7)
    )
    connected_rows = [
        (f"tt000000{number}", "tt0000001", 3, 1, 1) for number in (1, 3, 4)
    ]
    singleton_rows = [
        ("tt0000002", "tt0000002", 1, 1, 0),
        ("tt0000005", "tt0000005", 1, 0, 0),
    ]
    assert_rows(
        clusters.identity_clusters(export_df, links_df), connected_rows + singleton_rows
    )
