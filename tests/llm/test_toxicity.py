"""Tests for lexicon matching and fitting. The insults and obfuscated spellings are synthetic test data."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from reelgap.llm.toxicity import (
    TOXICITY_THRESHOLD,
    Lexicon,
    RepeatLimits,
    fit_lexicon,
    normalize_texts,
    score_toxicity,
    make_toxicity_scorer,
)
from reelgap.sources.scratch import materialize


def collect_toxicity_scores(docs, lexicon=Lexicon()):
    rows = docs.select(
        "doc_id", make_toxicity_scorer(lexicon)("text").alias("found")
    ).collect()
    return [row.found for row in sorted(rows)]


@pytest.mark.parametrize(
    "text, folded",
    [
        ("You 1d10t!", " you idiot "),
        ("mоrοn, ＳＣＵＭ and 𝐥𝐨𝐬𝐞𝐫", " moron scum and ioser "),
        ("stu\u200bp!d tr@$h @clown", " stupid trash aciown ciown "),
        ("room 455, (1001) and $5", " room and "),
        ("Été E\u0301te\u0301", " été été "),
        (None, " "),
    ],
)
def test_normalizes_text(text, folded):
    assert list(normalize_texts(pa.array([text], pa.string()))) == [folded]


def test_obfuscated_spellings_score_same_as_plain_spellings(documents):
    plain = [
        "kill yourself",
        "you loser",
        "worthless",
        "an asshole",
        "idiot",
        "idiot",
        "imbecile",
        "a clown",
    ]
    obfuscated = [
        "ki11 yourself",
        "you 1oser",
        "worth1ess",
        "@sshole",
        "ídiot",
        "i\u0301diot",
        "1mbec11e",
        "@clown",
    ]
    scores = collect_toxicity_scores(documents(plain + obfuscated))
    assert scores[: len(plain)] == scores[len(plain) :]
    assert all(row.n_matches == 1 for row in scores)


def test_automaton_matches_brute_force_phrase_search(documents):
    rng = random.Random(3)

    def random_words(count):
        return ["".join(rng.choices("xy", k=rng.randint(1, 4))) for _ in range(count)]

    def random_phrase(max_words):
        return " ".join(random_words(rng.randint(1, max_words))) + rng.choice(["", "*"])

    def matches_at(tokens, position, pattern):
        candidate = " ".join(tokens[position : position + len(pattern.split())])
        return (
            candidate.startswith(pattern[:-1])
            if pattern.endswith("*")
            else candidate == pattern
        )

    terms = {random_phrase(3): rng.randint(1, 8) / 8 for _ in range(25)}
    exceptions = [f"{word} {random_phrase(1)}" for word in random_words(6)]
    token_lists = [random_words(rng.randrange(40)) for _ in range(200)]
    expected = []
    for tokens in token_lists:
        positions = range(len(tokens))
        excluded = {
            n + k
            for n in positions
            for e in exceptions
            if matches_at(tokens, n, e)
            for k in range(len(e.split()))
        }
        match_weights = [
            [weight for term, weight in terms.items() if matches_at(tokens, n, term)]
            for n in set(positions) - excluded
        ]
        expected.append(
            sum(max(weights, default=0) for weights in match_weights)
            / math.sqrt(len(tokens) + 25)
        )
    scores = collect_toxicity_scores(
        documents(map(" ".join, token_lists)), Lexicon(terms, exceptions)
    )
    assert [row.strength**2 for row in scores] == pytest.approx(expected)


def test_matches_whole_words_outside_exception_phrases(documents):
    lexicon = Lexicon(
        {"ass": 1.0, "fool*": 0.5, "foolish": 0.9, "get lost": 2.0}, ["april fool*"]
    )
    texts = [
        "classic assets",
        "ass ass",
        "fools",
        "foolish",
        "April Fools, you fool",
        "get\n lost",
        None,
        "",
    ]
    scores = collect_toxicity_scores(documents(texts), lexicon)
    weights = [0, 2.0, 0.5, 0.9, 0.5, 2.0, 0, 0]
    word_counts = [2, 2, 1, 1, 4, 2, 0, 0]
    assert [row.n_matches for row in scores] == [0, 2, 1, 1, 1, 1, 0, 0]
    densities = [
        weight / math.sqrt(n_words + 25)
        for weight, n_words in zip(weights, word_counts)
    ]
    assert [row.strength**2 for row in scores] == pytest.approx(densities)


def test_scores_cover_full_text_and_are_normalized_by_length(documents):
    filler = "a calm and friendly sentence " * 2000
    texts = [
        "you 1d10t",
        f"{filler} idiot",
        filler + "idiot moron " * 20,
        "put it in the trash can",
        None,
    ]
    assert [
        row.score >= TOXICITY_THRESHOLD
        for row in collect_toxicity_scores(documents(texts))
    ] == [True, False, True, False, False]
    assert collect_toxicity_scores(documents([])) == []


def test_fit_learns_stem_but_not_words_from_duplicated_text(documents, table):
    rng = random.Random(0)
    vocabulary = ["".join(rng.choices("bcdfghaeiou", k=6)) for _ in range(300)]

    def make_text(*extra_words):
        return " ".join([*rng.choices(vocabulary, k=40), *extra_words])

    def make_insults():
        return [f"zork{suffix}" for suffix in rng.sample(vocabulary, 4)]

    cooccurring_words = [f"{letter}xyq" for letter in "jklmnpqrstvw"]
    toxic_texts = [make_text(*make_insults()) for _ in range(15)] + [
        make_text(*cooccurring_words, *make_insults()) for _ in range(15)
    ]
    texts = toxic_texts + [make_text() for _ in range(200)] + [None]
    labels = table(
        "doc_id long, toxic int",
        *[(n, int(n < len(toxic_texts))) for n in range(len(texts))],
        (5000, None),
    )
    lexicon = fit_lexicon(documents(texts), labels)
    assert "zork*" in lexicon.terms
    assert sum(term.rstrip("*") in cooccurring_words for term in lexicon.terms) <= 2
    scores = collect_toxicity_scores(
        documents([make_text("z0rkish", "zorkoid", "zorky"), make_text()]), lexicon
    )
    assert [row.score >= TOXICITY_THRESHOLD for row in scores] == [True, False]


def test_fit_learns_rare_and_frequent_insults_and_counts_near_duplicates_once(
    documents, table
):
    rng = random.Random(2)
    vocabulary = ["".join(rng.choices("bcdfghaeiou", k=6)) for _ in range(300)]

    def make_text(*extra_words):
        words = [*rng.choices(vocabulary, k=40), *extra_words]
        return " ".join(rng.sample(words, len(words)))

    rare_insults = ["plimsy", "wuzzle", "snarvo"]
    cooccurring_words = [f"{letter}xyq" for letter in "jklmnpqrstvw"]
    toxic_texts = [
        make_text("zorkenheim", "zorkenheim", insult)
        for insult in rare_insults
        for _ in range(20)
    ]
    original_words = make_text("zorkenheim", *cooccurring_words).split()
    toxic_texts += [
        " ".join(
            rng.choice(vocabulary) if rng.random() < 0.04 else w for w in original_words
        )
        for _ in range(60)
    ]
    texts = toxic_texts + [make_text() for _ in range(400)]
    labels = table(
        "doc_id long, toxic int",
        *[(n, int(n < len(toxic_texts))) for n in range(len(texts))],
    )
    lexicon = fit_lexicon(documents(texts), labels, seed=Lexicon({}, ()))
    scores = collect_toxicity_scores(
        documents(["zorkenheim", *rare_insults, " ".join(cooccurring_words)]), lexicon
    )
    assert [row.n_matches for row in scores] == [1, 1, 1, 1, 0]


def test_fit_adds_benign_words_as_exceptions_and_does_not_overgeneralize_stems(
    documents, table
):
    rng = random.Random(1)
    vocabulary = ["".join(rng.choices("bcdfghaeiou", k=6)) for _ in range(300)]

    def make_text(*extra_words):
        return " ".join([*rng.choices(vocabulary, k=40), *extra_words])

    toxic_texts = [
        make_text(*[f"zork{suffix}" for suffix in rng.sample(vocabulary, 4)])
        for _ in range(20)
    ]
    toxic_texts += [make_text("plimsy", "plimsy") for _ in range(20)]
    texts = (
        toxic_texts
        + [make_text("zorkmid") for _ in range(15)]
        + [make_text() for _ in range(300)]
    )
    labels = table(
        "doc_id long, toxic int",
        *[(n, int(n < len(toxic_texts))) for n in range(len(texts))],
    )
    lexicon = fit_lexicon(documents(texts), labels, seed=Lexicon({}, ()))
    assert (lexicon.terms, lexicon.exceptions) == (
        {"piimsy": 1.0, "zork*": 1.0},
        ("zorkmid",),
    )
    scores = collect_toxicity_scores(
        documents(["a zorkmid", "a plimsoll", "a zorkish zorkmid", "pl1msy"]), lexicon
    )
    assert [row.n_matches for row in scores] == [0, 0, 1, 1]


def test_fit_ignores_repetition_in_long_texts_unless_repeat_limits_are_raised(
    documents, table
):
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("bcdfghaeou", k=6)) for _ in range(300)]
    toxic_texts = [
        " ".join(f"zorken {word}" for word in rng.choices(vocabulary, k=20_000))
        for _ in range(2)
    ]
    docs = documents(
        toxic_texts + [" ".join(rng.choices(vocabulary, k=2000)) for _ in range(20)]
    )
    labels = table("doc_id long, toxic int", *[(n, int(n < 2)) for n in range(22)])
    seed_lexicon = Lexicon({}, ())
    assert fit_lexicon(docs, labels, seed_lexicon).terms == {}
    assert fit_lexicon(
        docs, labels, seed_lexicon, repeats=RepeatLimits(10**6, 10**6)
    ).terms == {"zorken": 1.0}


def test_duplicate_labels_do_not_affect_sampling(documents, table):
    docs = documents(
        [
            *[f"you idiot{' and moron' * n}" for n in range(5)],
            *["kind words " * n for n in range(1, 6)],
        ]
    )
    labels = [(n, int(n < 5)) for n in range(10)]
    baseline = fit_lexicon(
        docs, table("doc_id long, toxic int", *labels), texts_per_class=5
    )
    with_duplicates = fit_lexicon(
        docs, table("doc_id long, toxic int", *labels * 6), texts_per_class=5
    )
    assert (with_duplicates.intercept, with_duplicates.slope) == pytest.approx(
        (baseline.intercept, baseline.slope)
    )


def test_fit_runs_at_most_one_python_worker_per_task(
    documents, table, monkeypatch, capsys
):
    plans = []

    def explain_and_materialize(df, label):
        df.explain()
        plans.append(capsys.readouterr().out)
        return materialize(df, label)

    monkeypatch.setattr("reelgap.llm.toxicity.materialize", explain_and_materialize)
    fit_lexicon(
        documents(["you idiot", "kind words"]),
        table("doc_id long, toxic int", (0, 1), (1, 0)),
    )
    assert len(plans) > 5 and [
        plan.count("Python") for plan in plans if "Python" in plan
    ] == [1]


def test_fit_returns_seed_lexicon_when_a_class_is_missing(documents, table):
    assert (
        fit_lexicon(
            documents(["fine", "good"]),
            table("doc_id long, toxic int", (0, 0), (1, None)),
        )
        == Lexicon()
    )
    assert fit_lexicon(documents([]), table("doc_id long, toxic int")) == Lexicon()


def test_held_out_precision_and_recall(spark, corpus_dir):
    labels = spark.read.parquet(f"{corpus_dir}/labels.parquet")
    rows = [
        row
        for row in score_toxicity(spark, corpus_dir).join(labels, "doc_id").collect()
        if row.held_out
    ]
    assert np.mean([row.toxic for row in rows if row.predicted]) >= 0.9
    assert np.mean([row.predicted for row in rows if row.toxic]) >= 0.8
