"""Tests for near-duplicate grouping against hand-computed results, brute force and SQL."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from reelgap.llm import near_duplicates, set_links
from reelgap.llm.near_duplicates import (
    SHINGLE_COMPONENTS_SQL,
    group_near_duplicates,
    min_max_signature,
    near_duplicate_groups,
)
from tests.support import assert_matches_sql, assert_rows


def brute_force_near_duplicates(texts):
    tokenized_docs = [text.split() for text in texts]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in tokenized_docs
    ]
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if 100 * len(shingle_sets[a] & shingle_sets[b]) >= 80 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(labels)
    ]


def test_min_max_signatures_estimate_similarity_without_bias():
    rng = np.random.default_rng(0)
    multipliers = rng.integers(1 << 32, size=144, dtype=np.uint32) | np.uint32(1)
    estimates = []
    for _ in range(200):
        shingles = rng.integers(1 << 64, size=1500, dtype=np.uint64)
        left_signature, right_signature = (
            min_max_signature(subset, multipliers)
            for subset in (shingles[:1200], shingles[300:])
        )
        estimates.append(np.mean(left_signature == right_signature))
    assert abs(np.mean(estimates) - 0.6) < 0.01
    assert np.var(estimates) < 0.7 * (0.6 * 0.4 / len(multipliers))


def test_edge_cases_match_hand_computed_groups(documents):
    long_text = " ".join(f"w{i}" for i in range(100_000))
    rows = [
        (9, "a b c d e f g h i"),
        (7, " A b\tc\nd e f g H "),
        (8, "a b c d e f g"),
        (1, None),
        (2, ""),
        (3, " "),
        (4, "Two words"),
        (5, "two  words"),
        (5, "two  words"),
        (6, "two words."),
        (10, "É"),
        (11, "é"),
        (12, long_text),
        (13, f"{long_text} more"),
        (None, "two words"),
    ]
    # Documents 9 and 7 share 4 of 5 shingles, exactly the 80% threshold; 7 and 8 share only 3 of 4.
    shingle_counts = [5, 4, 3, 0, 0, 0, 1, 1, 1, 1, 1, 1, 99_996, 99_997, 1]
    components = [7, 7, 8, 1, 2, 3, 4, 4, 4, 6, 10, 11, 12, 12, None]
    expected = [
        (doc_id, n_shingles, root, root == doc_id)
        for (doc_id, _), n_shingles, root in zip(rows, shingle_counts, components)
    ]
    assert_rows(group_near_duplicates(documents(rows)), expected)


@pytest.mark.parametrize("max_copies", [20, near_duplicates.MAX_BUCKET_COPIES])
def test_large_clusters_chains_and_shared_passages_match_brute_force(
    documents, monkeypatch, max_copies
):
    monkeypatch.setattr(near_duplicates, "MAX_BUCKET_COPIES", max_copies)
    monkeypatch.setattr(set_links, "BLOCK_DOCUMENTS", 12)
    monkeypatch.setattr(near_duplicates, "MAX_BROADCAST_IDS", 0)
    rng = random.Random(0)

    def generate_words(n_words):
        return [f"w{rng.getrandbits(40)}" for _ in range(n_words)]

    def replace_random_words(words, n_edits):
        positions = rng.sample(range(len(words)), n_edits)
        return [
            generate_words(1)[0] if position in positions else word
            for position, word in enumerate(words)
        ]

    original = generate_words(150)
    passage = generate_words(80)
    chain_source = generate_words(400)
    cluster = [replace_random_words(original, rng.randint(1, 4)) for _ in range(80)]
    passage_docs = [passage + generate_words(rng.randint(2, 60)) for _ in range(60)]
    edited_copies = [replace_random_words(words, 1) for words in passage_docs[:20]]
    chain = [chain_source[start : start + 100] for start in range(0, 300, 8)]
    texts = [
        " ".join(words)
        for words in [
            *cluster,
            *[cluster[0]] * 30,
            *passage_docs,
            *edited_copies,
            *chain,
        ]
    ]
    rng.shuffle(texts)
    assert_rows(
        group_near_duplicates(documents(texts)), brute_force_near_duplicates(texts)
    )


def test_templated_pages_match_brute_force(documents, monkeypatch):
    monkeypatch.setattr(set_links, "BLOCK_DOCUMENTS", 8)
    monkeypatch.setattr(near_duplicates, "MAX_BUCKET_COPIES", 0)
    rng = random.Random(0)
    # Five of the 100 words vary, and two pages are near-duplicates if at least three of those match.
    pages = [
        [
            f"w{position}-{rng.randrange(12) * (position % 20 == 9)}"
            for position in range(100)
        ]
        for _ in range(300)
    ]
    texts = [" ".join(words) for words in pages]
    expected = brute_force_near_duplicates(texts)
    assert 30 < sum(is_kept for *_, is_kept in expected) < 270
    assert_rows(group_near_duplicates(documents(texts)), expected)


@pytest.mark.parametrize("similarity_pct", [50, 80])
def test_prefix_filter_keeps_all_pairs_meeting_threshold_across_set_sizes(
    spark, similarity_pct
):
    cases = [
        (overlap, left_only, right_only)
        for overlap in range(1, 25)
        for left_only in range(7)
        for right_only in range(left_only, 9)
    ]
    shingle_sets, expected = [], []
    for overlap, left_only, right_only in cases:
        start = 100 * len(shingle_sets)
        shingle_sets += [
            list(range(start - left_only, start + overlap)),
            list(range(start, start + overlap + right_only)),
        ]
        if 100 * overlap >= similarity_pct * (overlap + left_only + right_only):
            expected.append((len(shingle_sets) - 1, len(shingle_sets) - 2))
    shingles_df = spark.createDataFrame(
        pa.table(
            {
                "doc_id": range(len(shingle_sets)),
                "label": range(len(shingle_sets)),
                "shingles": shingle_sets,
            }
        )
    )
    assert_rows(set_links.find_spanning_links(shingles_df, similarity_pct), expected)


def test_id_with_multiple_texts_is_linked_through_each_text(documents):
    a, b, c, d, e = (" ".join(f"{letter}{i}" for i in range(54)) for letter in "abcde")
    exact_duplicate_rows = [(1, a), (2, b), (5, a), (5, b)]
    near_duplicate_rows = [
        (10, c),
        (11, d),
        (12, f"{c} more"),
        (12, f"{d} more"),
        *[(12, e)] * 2000,
    ]
    expected = [(1, 50, 1, True), (2, 50, 1, False), *[(5, 50, 1, False)] * 2]
    expected += [
        (10, 50, 10, True),
        (11, 50, 10, False),
        *[(12, 51, 10, False)] * 2,
        *[(12, 50, 10, False)] * 2000,
    ]
    assert_rows(
        group_near_duplicates(documents(exact_duplicate_rows + near_duplicate_rows)),
        expected,
    )


def test_empty_input_returns_no_rows(documents):
    assert_rows(group_near_duplicates(documents([])), [])


def test_corpus_groups_match_sql(spark, corpus_dir):
    groups_df = near_duplicate_groups(spark, corpus_dir)
    assert_matches_sql(groups_df, SHINGLE_COMPONENTS_SQL, corpus_dir)
    assert not all(row.kept for row in groups_df.collect())
