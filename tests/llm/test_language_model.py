"""Tests for Stupid Backoff scores against hand-computed values, a brute-force model and SQL."""

import math
import random
from collections import Counter

import pytest

from reelgap.llm import ngram_tables
from reelgap.llm.language_model import (
    TRIGRAM_SCORES_SQL,
    backoff_scores,
    score_documents,
)
from reelgap.llm.ngram_tables import count_ngrams, score_with_model, save_model
from tests.support import assert_matches_sql, assert_rows, data_dir


def brute_force_scores(rows, order):
    tokenized_docs = [(text or "").lower().split() for _, text in rows]
    counts_per_doc = [
        Counter(
            tuple(words[i : i + n])
            for n in range(1, order + 1)
            for i in range(len(words) - n + 1)
        )
        for words in tokenized_docs
    ]
    corpus_counts = sum(counts_per_doc, Counter())
    for (doc_id, _), words, doc_counts in zip(rows, tokenized_docs, counts_per_doc):
        other_counts = corpus_counts - doc_counts
        other_counts[()] = max(sum(map(len, tokenized_docs)) - len(words), 1)

        def score_ngram(ngram):
            if not ngram:
                return 1 / other_counts[()]
            return (
                other_counts[ngram] / other_counts[ngram[:-1]]
                if other_counts[ngram]
                else 0.4 * score_ngram(ngram[1:])
            )

        log10_score = sum(
            (
                math.log10(score_ngram(tuple(words[max(i - order, 0) : i])))
                for i in range(1, len(words) + 1)
            ),
            0.0,
        )
        n_unseen = sum(not other_counts[(word,)] for word in words)
        yield doc_id, len(words), n_unseen, log10_score, (
            10 ** (-log10_score / len(words)) if words else None
        )


def test_each_backoff_level_matches_hand_computed_score(documents):
    scored = (
        score_documents(documents(["A b, c d a z", "a b c", "a b x c d"]))
        .orderBy("doc_id")
        .first()
    )
    # P(a) = 2/8, P(b | a) = 2/2, P(c | a b) = 1/2; d backs off to a bigram, a to a unigram, and z is unseen.
    expected = 2 / 8 * 1 * 1 / 2 * (0.4 * 1 / 2) * (0.4**2 * 2 / 8) * (0.4**3 / 8)
    assert (scored.n_words, scored.n_unseen) == (6, 1)
    assert scored.log10_score == pytest.approx(math.log10(expected))


@pytest.mark.parametrize("order", [1, 3, 4])
def test_edge_cases_and_skewed_ngrams_match_brute_force(documents, order):
    rng = random.Random(order)
    texts = [
        " ".join(rng.choices("aaabbcdefg", k=rng.randrange(30))) for _ in range(40)
    ]
    rows = list(
        enumerate(
            [*texts, None, "", " \n", "lone", "é ü é", "a b " * 20_000, "only me " * 50]
        )
    )
    rows += [rows[3], (None, "a b c")]
    assert_rows(
        score_documents(documents(rows), order=order, batch_words=3000),
        list(brute_force_scores(rows, order)),
    )


def test_separate_training_corpus_excludes_scored_documents_from_counts(documents):
    rng = random.Random(0)
    train_rows = [
        (doc_id, " ".join(rng.choices("aabcdef", k=12))) for doc_id in range(12)
    ] + [(12, None)]
    eval_rows = [(0, train_rows[0][1]), (1, "a b z z a"), (2, "a b z z a"), (3, None)]
    expected = [next(brute_force_scores([row, *train_rows], 3)) for row in eval_rows]
    assert_rows(
        score_documents(documents(eval_rows), documents(train_rows), batch_words=10),
        expected,
    )


@pytest.mark.parametrize("texts", [[], [None, ""], ["alone alone"]])
def test_empty_and_single_document_corpora_match_brute_force(documents, texts):
    assert_rows(
        score_documents(documents(texts)),
        list(brute_force_scores(list(enumerate(texts)), 3)),
    )


@pytest.mark.parametrize("order", [1, 4])
def test_saved_model_matches_brute_force_on_edge_cases(documents, monkeypatch, order):
    monkeypatch.setattr(ngram_tables, "BROADCAST_NGRAMS", 4)
    rng = random.Random(order)
    texts = [" ".join(rng.choices("aaAbbcdeé", k=rng.randrange(20))) for _ in range(40)]
    train_rows = list(enumerate([*texts[:30], texts[0], None, "a b " * 5000]))
    eval_rows = [
        *enumerate([*texts[25:], None, "", "a b z a b c", "b a " * 5000]),
        (0, texts[25]),
        (None, "a b c"),
    ]
    model = save_model(
        count_ngrams(documents(train_rows), order), f"ngrams_up_to_{order}", n_buckets=4
    )
    expected = [
        next(brute_force_scores([row, *train_rows], order)) for row in eval_rows
    ]
    assert_rows(score_with_model(documents(eval_rows), model), expected)


def test_empty_model_treats_all_words_as_unseen(documents):
    model = count_ngrams(documents([]), order=2)
    assert_rows(
        score_with_model(documents(["a b"]), model),
        list(brute_force_scores([(0, "a b")], 2)),
    )
    assert_rows(score_with_model(documents([]), model), [])


def test_corpus_scores_match_sql(spark):
    input_dir = data_dir("sf0.001")
    assert (
        assert_matches_sql(
            backoff_scores(spark, input_dir), TRIGRAM_SCORES_SQL, input_dir
        )
        > 0
    )
