"""Test benchmark contamination detection against hand-computed results, brute force and reference SQL."""

import random

import pytest

from reelgap.llm import decontamination
from reelgap.llm.decontamination import (
    CONTAMINATION_SQL,
    benchmark_contamination,
    find_contamination,
)
from tests.support import assert_matches_sql, assert_rows

BENCHMARK_SCHEMA = "item_id long, text string"


def brute_force_contamination(text, items, window_words, containment_pct):
    words = text.split()
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in enumerate(map(str.split, items)):
        window_size = min(len(item_words), window_words)
        ngram_size = min(window_size, 3)
        for window in (
            item_words[offset : offset + window_size]
            for offset in range(len(item_words) - window_size + 1)
        ):
            for start in range(len(words) - window_size + 1):
                ngram_matches = [
                    words[start + k :][:ngram_size] == window[k:][:ngram_size]
                    for k in range(window_size - ngram_size + 1)
                ]
                if 100 * sum(ngram_matches) >= containment_pct * len(ngram_matches):
                    matched_positions.update(range(start, start + window_size))
                    matched_item_ids.add(item_id)
    return len(words), len(matched_positions), sorted(matched_item_ids)


def test_edge_cases_match_hand_computed_results(documents, table):
    ten_words = "one two three four five six seven eight nine ten"
    items = [
        (1, f"{ten_words} eleven"),
        (1, f"{ten_words} eleven"),
        (2, "École x"),
        (3, None),
        (4, "..."),
        (None, "nameless"),
    ]
    texts = [
        f"so: {ten_words.upper().replace(' ', '_-')}, eleven twelve; {ten_words}",
        ten_words.removesuffix(" ten"),
        "ten École X",
        "école x",
        None,
        "",
        "filler " * 100_000 + ten_words,
        "nameless",
    ]
    actual = find_contamination(
        documents([*enumerate(texts), (2, texts[2])]), table(BENCHMARK_SCHEMA, *items)
    ).collect()
    assert sorted(
        (*row[:3], list(map(tuple, row.spans)), row.item_ids) for row in actual
    ) == [
        (0, 23, 21, [(1, 12), (13, 23)], [1]),
        (1, 9, 0, [], []),
        (2, 3, 2, [(1, 3)], [2]),
        (2, 3, 2, [(1, 3)], [2]),
        (3, 2, 0, [], []),
        (4, 0, 0, [], []),
        (5, 0, 0, [], []),
        (6, 100_010, 10, [(100_000, 100_010)], [1]),
        (7, 1, 1, [(0, 1)], []),
    ]


@pytest.mark.parametrize("containment_pct, filter_bits", [(100, 6), (60, 26)])
def test_random_texts_match_brute_force_even_with_saturated_filter(
    documents, table, monkeypatch, containment_pct, filter_bits
):
    monkeypatch.setattr(decontamination, "FILTER_BITS", filter_bits)
    rng = random.Random(containment_pct)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(60))) for _ in range(50)]
    items = [" ".join(rng.choices("abc", k=size)) for size in (4, 5, 7, 8, 15, 25)]
    actual = find_contamination(
        documents(texts),
        table(BENCHMARK_SCHEMA, *enumerate(items)),
        window_words=7,
        containment_pct=containment_pct,
    )
    expected = [
        (doc_id, *brute_force_contamination(text, items, 7, containment_pct))
        for doc_id, text in enumerate(texts)
    ]
    assert_rows(actual.drop("spans", "text_hash"), expected)


def test_matches_each_row_by_text_regardless_of_doc_id(documents, table):
    duplicate_docs = [(doc_id, "a secret answer") for doc_id in range(10, 3000)]
    rows = [
        (None, "secret answer"),
        (None, "harmless"),
        (1, "the very secret answer"),
        (1, "harmless"),
        *duplicate_docs,
    ]
    actual = find_contamination(
        documents(rows), table(BENCHMARK_SCHEMA, (7, "secret answer"))
    )
    expected = [(None, 2, 2, [7]), (None, 1, 0, []), (1, 4, 2, [7]), (1, 1, 0, [])]
    assert_rows(
        actual.drop("spans", "text_hash"),
        expected + [(doc_id, 3, 2, [7]) for doc_id, _ in duplicate_docs],
    )


def test_handles_empty_tables(documents, table):
    assert_rows(
        find_contamination(documents(["two words"]), table(BENCHMARK_SCHEMA)).drop(
            "text_hash"
        ),
        [(0, 2, 0, [], [])],
    )
    assert_rows(
        find_contamination(documents([]), table(BENCHMARK_SCHEMA, (1, "two words"))), []
    )


def test_corpus_contamination_matches_sql(spark, corpus_dir):
    actual = benchmark_contamination(spark, corpus_dir)
    assert_matches_sql(actual, CONTAMINATION_SQL, corpus_dir)
    assert any(row.contaminated for row in actual.collect())
