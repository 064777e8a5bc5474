"""Tests for fuzzy record linkage, checked against a brute-force comparison and held-out IDs."""

import math
import random
import re
from bisect import bisect
from collections import Counter
from functools import cache
from itertools import combinations, product
from statistics import mean

import pytest

from reelgap.operators import linkage
from reelgap.operators.match_weights import MatchModel, fit_match_model
from reelgap.queries.identity import fuzzy_title_linkage, link_film_listings
from reelgap.sources.raw import ParquetSources
from tests.support import assert_rows, data_dir, open_sources, collect_sorted_rows

ENTRIES_SCHEMA = "name string, year int, shown_in int"
NAMES_SCHEMA = "title_id string, key string, kind int, start_year int, is_movie boolean, num_votes int"


def test_inexact_matches_are_linked_with_lower_confidence(table):
    basics = table(
        "title_id string, title_type string, primary_title string, original_title string, start_year int",
        ("famous", "movie", "The Long Voyage", "Le Long Périple", 1990),
        ("namesake", "movie", "Long Voyage", None, 1990),
        ("remake", "movie", "The Long Voyage", None, 2015),
        ("sequel", "movie", "The Long Voyage 2", None, 1991),
        ("undated", "movie", "Up", "?", None),
        ("classic", "movie", "Vertigo", None, 1958),
        ("short", "movie", "Alien", None, 1979),
        ("old", "movie", "Casablanca", None, 1942),
        ("episode", "tvEpisode", "Vertigo", None, 1959),
    )
    votes = table(
        "title_id string, num_votes int",
        ("famous", 900),
        ("remake", 50),
        ("episode", 5),
    )
    aliases = table(
        "title_id string, title string",
        ("remake", "A Longa Viagem"),
        ("unknown", "Nothing"),
    )
    expected = {
        ("LONG VOYAGE, THE", 1990, None): (
            "famous",
            "name",
            "primary_title",
            0,
            0,
            True,
        ),
        ("Long periple!", 1991, None): (
            "famous",
            "name",
            "original_title",
            1,
            1,
            False,
        ),
        ("Longa Viagem", 14, None): ("remake", "name", "alias", -1, 1, False),
        ("The Long Voyage", None, None): (
            "famous",
            "name",
            "primary_title",
            None,
            2,
            True,
        ),
        ("The Long Voyage", 2003, None): (
            "famous",
            "name",
            "primary_title",
            13,
            4,
            True,
        ),
        ("The Long Voyage", None, 2016): (
            "remake",
            "name",
            "primary_title",
            1,
            0,
            False,
        ),
        ("The Lnog Voyage", 2015, None): (
            "remake",
            "spelling",
            "primary_title",
            0,
            3,
            False,
        ),
        ("The Long Voyge 2", 1990, None): (
            "sequel",
            "spelling",
            "primary_title",
            -1,
            4,
            False,
        ),
        ("Voyage Long (Restored)", 2015, 2020): (
            "remake",
            "reworded",
            "primary_title",
            0,
            1,
            False,
        ),
        ("Long Voyage + Q&A", 2015, None): (
            "remake",
            "reworded",
            "primary_title",
            0,
            1,
            False,
        ),
        ("The Lnog Voyaeg", 2015, None): (
            "remake",
            "spelling",
            "primary_title",
            0,
            6,
            False,
        ),
        ("Vrtgo", 1958, None): ("classic", "spelling", "primary_title", 0, 7, False),
        ("Vrtgo", 2001, None): ("classic", "spelling", "primary_title", 43, 11, False),
        ("Alyan", 1979, None): ("short", "spelling", "primary_title", 0, 7, False),
        ("Cesablanka", 1946, None): ("old", "spelling", "primary_title", 4, 10, False),
        ("Up", 2009, None): ("undated", "name", "primary_title", None, 2, False),
        ("Vertgio", 1958, None): ("classic", "spelling", "primary_title", 0, 4, False),
        ("Vertgo", None, None): (
            "classic",
            "spelling",
            "primary_title",
            None,
            6,
            False,
        ),
        ("Vertigo", None, 2018): ("classic", "name", "primary_title", 60, 1, False),
        ("Vertigo", 1959, None): ("classic", "name", "primary_title", 1, 1, False),
    }
    unmatched = [
        ("The Long Voyage 3", 1991, None),
        ("Nothing", None, None),
        ("!", None, None),
        (None, 1990, 2000),
    ]
    unmatched += [("The Lnog Voyaeg 3", 1991, None), ("The Lang Vayoge", 1990, None)]
    expected |= dict.fromkeys(unmatched, (None,) * 6)
    entries = table(ENTRIES_SCHEMA, *expected)
    names = linkage.build_title_name_keys(basics, votes, aliases)
    linked = linkage.link_titles(entries, names)
    assert_rows(
        linked.drop("confidence"), [(*entry, *link) for entry, link in expected.items()]
    )
    confidence = dict(collect_sorted_rows(linked, "name", "confidence"))
    assert (
        confidence["Cesablanka"] < 0.5
        and confidence["Alyan"] < 0.9 < confidence["Long periple!"]
    )
    confident_links = dict(
        collect_sorted_rows(
            linkage.link_titles(entries, names, min_confidence=0.9), "name", "title_id"
        )
    )
    assert [
        confident_links[name] for name in ("Cesablanka", "Alyan", "Long periple!")
    ] == [None, None, "famous"]


def test_expectation_maximization_recovers_known_mixture_from_weak_prior(table):
    true_probs = {
        "a": ([0.9, 0.1], [0.2, 0.8]),
        "b": ([0.7, 0.2, 0.1], [0.1, 0.3, 0.6]),
        "c": ([0.8, 0.2], [0.3, 0.7]),
    }
    rows, expected = [], {}
    for levels in product(range(2), range(3), range(2)):
        m_prob, u_prob = (
            math.prod(
                probs[component][level]
                for probs, level in zip(true_probs.values(), levels)
            )
            for component in (0, 1)
        )
        rows += [levels] * round(7000 * m_prob + 3000 * u_prob)
        expected[levels] = 7 * m_prob / (7 * m_prob + 3 * u_prob)
    weak_prior = {
        "a": ([0.6, 0.4], [0.4, 0.6]),
        "b": ([1 / 3] * 3, [1 / 3] * 3),
        "c": ([0.5, 0.5], [0.5, 0.5]),
    }
    links = table("a int, b int, c int", *rows, (None, None, None))
    model = fit_match_model(links, MatchModel(0.5, weak_prior), prior_links=0.01)
    actual = {
        row[:3]: row[3]
        for row in links.distinct()
        .withColumn("confidence", model.confidence())
        .collect()
    }
    assert actual == pytest.approx(expected | {(None, None, None): 0.7}, abs=1e-3)


def test_best_match_agrees_with_brute_force(table):
    rng = random.Random(5)

    def random_name() -> str:
        return "".join(rng.choices("xy", k=rng.randint(6, 11)))

    names = [
        (
            f"tt{i}",
            random_name(),
            rng.randrange(3),
            rng.randint(2000, 2006),
            i % 3 > 0,
            rng.randrange(4),
        )
        for i in range(400)
    ]
    entries = [(random_name(), rng.randint(1998, 2008), None) for _ in range(300)]

    def deletion_variants(key: str) -> set[str]:
        return {key[:pos] + key[pos + 1 :] for pos in range(len(key) + 1)}

    @cache
    def single_edit_variants(key: str) -> set[str]:
        splits = [(key[:pos], key[pos:]) for pos in range(len(key) + 1)]
        edits = {
            head + char + tail[n_deleted:]
            for head, tail in splits
            for char in ("", "x", "y")
            for n_deleted in (0, 1)
        }
        return edits | {head + tail[1::-1] + tail[2:] for head, tail in splits}

    def find_best_match(name: str, year: int) -> tuple:
        matches, fallback_matches = [], []
        for title, key, kind, start_year, is_movie, votes in names:
            spelling_penalty = 0 if key == name else 3 + (len(name) < 8)
            year_penalty = abs(start_year - year) if abs(start_year - year) <= 2 else 4
            match = (
                spelling_penalty + year_penalty + 2 * (not is_movie),
                key != name,
                kind,
                -votes,
                title,
            )
            if deletion_variants(key) & deletion_variants(name):
                matches.append(match)
            elif single_edit_variants(key) & single_edit_variants(name):
                fallback_matches.append(match)
        matches = sorted(matches or fallback_matches)
        return (
            (matches[0][-1], sum(match[0] == matches[0][0] for match in matches) > 1)
            if matches
            else (None, None)
        )

    linked = linkage.link_titles(
        table(ENTRIES_SCHEMA, *entries), table(NAMES_SCHEMA, *names)
    )
    expected = [(name, year, *find_best_match(name, year)) for name, year, _ in entries]
    assert_rows(linked.select("name", "year", "title_id", "ambiguous"), expected)


def test_links_names_with_two_typos_at_any_position(table):
    rng = random.Random(2)
    letters = "bcdfghjklmnpqrstvwxz"

    def add_typo(name: str) -> str:
        pos = rng.randrange(len(name) - 1)
        random_char = rng.choice(letters)
        first, second = name[pos : pos + 2]
        replacement = rng.choice(
            [second, random_char + second, random_char + first + second, second + first]
        )
        return name[:pos] + replacement + name[pos + 2 :]

    keys = ["".join(rng.choices(letters, k=length)) for length in [*range(8, 30), 300]]
    names = table(NAMES_SCHEMA, *[(key, key, 0, 2000, True, 0) for key in keys])
    # Add one typo on each side of a split point so that the two edits never overlap.
    splits = [(key, rng.randint(2, len(key) - 2)) for key in keys for _ in range(30)]
    expected = {add_typo(key[:pos]) + add_typo(key[pos:]): key for key, pos in splits}
    linked = linkage.link_titles(
        table(ENTRIES_SCHEMA, *[(misspelled, 2000, None) for misspelled in expected]),
        names,
    )
    assert_rows(linked.select("name", "title_id"), list(expected.items()))


def test_most_listings_are_linked_with_one_row_per_listing(spark):
    input_dir = data_dir("sf0.01")
    links = collect_sorted_rows(
        link_film_listings(spark, input_dir), "listing_id", "match_method"
    )
    listing_ids = (
        open_sources(input_dir).sql("SELECT listing_id FROM film_listings").fetchall()
    )
    assert sorted((key,) for key, _ in links) == sorted(listing_ids)
    assert {method for _, method in links} == {*linkage.LINK_METHODS, None}
    assert sum(method is not None for _, method in links) / len(links) > 0.7


def test_links_agree_with_the_held_out_id_export(spark):
    input_dir = data_dir("sf0.01")
    ground_truth_sql = """SELECT lower(lb), list(imdb) FROM wikidata_ids SEMI JOIN imdb_basics ON imdb = title_id GROUP BY 1"""
    ground_truth = dict(open_sources(input_dir).sql(ground_truth_sql).fetchall())
    links = collect_sorted_rows(
        fuzzy_title_linkage(spark, input_dir), "source", "entry_key", "title_id"
    )

    labeled = [
        (title, ground_truth[key])
        for source, key, title in links
        if source == "letterboxd" and key in ground_truth
    ]
    n_correct = sum(title in true_titles for title, true_titles in labeled)
    assert n_correct / sum(title is not None for title, _ in labeled) > 0.98
    assert n_correct / len(labeled) > 0.97
    box_office = [title for source, _, title in links if source == "box_office"]
    assert box_office.count(None) / len(box_office) < 0.02


def test_confidence_is_calibrated_when_a_fifth_of_titles_are_missing(spark):
    input_dir = data_dir("sf0.01")
    ground_truth_sql = """SELECT lower(lb), list(imdb) FROM wikidata_ids SEMI JOIN imdb_basics ON imdb = title_id GROUP BY 1"""
    ground_truth = dict(open_sources(input_dir).sql(ground_truth_sql).fetchall())
    sources = ParquetSources(spark, input_dir)
    basics = sources.table("imdb_basics").filter("crc32(title_id) % 5 > 0")
    names = linkage.build_title_name_keys(
        basics, sources.table("imdb_ratings"), sources.table("imdb_akas")
    )
    entry_exprs = (
        "film_id",
        "film_name AS name",
        "release_year AS year",
        "int(NULL) AS shown_in",
    )
    links = linkage.link_titles(
        sources.table("letterboxd_films").selectExpr(*entry_exprs), names
    ).collect()

    labeled = [link for link in links if link.title_id and link.film_id in ground_truth]
    low_confidence, high_confidence = (
        [link for link in labeled if (link.confidence >= 0.5) == is_high]
        for is_high in (False, True)
    )
    assert len(low_confidence) > 30
    for group, tolerance in ((low_confidence, 0.1), (high_confidence, 0.03)):
        precision = mean(link.title_id in ground_truth[link.film_id] for link in group)
        assert mean(link.confidence for link in group) == pytest.approx(
            precision, abs=tolerance
        )

    calibration_error = Counter()
    for link in labeled:
        bin_index = bisect([0.1, 0.5, 0.9, 0.99], link.confidence)
        calibration_error[bin_index] += link.confidence - (
            link.title_id in ground_truth[link.film_id]
        )
    assert sum(map(abs, calibration_error.values())) / len(labeled) < 0.02


@pytest.mark.parametrize(
    ("n_drops", "width"), [(1, None), (2, linkage.BLOCK_PREFIX_LENGTH)]
)
def test_blocking_finds_all_candidate_pairs_without_shuffling_variants(
    spark, table, n_drops, width
):
    rng = random.Random(n_drops)
    keys = {
        "".join(rng.choices("ab", k=length))
        for length in range(1, 18)
        for _ in range(8)
    }

    @cache
    def blocking_keys(key: str) -> set[str]:
        lengths = range(max(len(key) - n_drops, 1), len(key) + 1)
        return {
            "".join(chars)[:width]
            for length in lengths
            for chars in combinations(key, length)
        }

    keys_df = table("key string", *keys)
    with linkage._allow_copartitioned_joins(spark):
        query_blocks, candidate_blocks, join_keys = linkage._build_copartitioned_blocks(
            keys_df, keys_df, n_drops, width
        )
        pairs = query_blocks.join(
            candidate_blocks.withColumnRenamed("key", "known"), join_keys
        ).select("key", "known")
        assert set(collect_sorted_rows(pairs)) == {
            pair
            for pair in product(keys, keys)
            if blocking_keys(pair[0]) & blocking_keys(pair[1])
        }
        assert not re.search(
            r"Exchange .*block", pairs._jdf.queryExecution().executedPlan().toString()
        )
