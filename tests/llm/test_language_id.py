"""Tests for language identification: held-out accuracy, sparsity, calibration and edge cases."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from reelgap.llm.language_id import (
    FEATURE_BITS,
    FtrlParams,
    identify_languages,
    make_language_predictor,
    train_classifier,
)
from tests.support import collect_sorted_rows


def collect_predictions(spark, classifier, docs_df):
    predictions_df = docs_df.select(
        "doc_id", make_language_predictor(spark, classifier)("text").alias("language")
    )
    return [tuple(row.language) for row in sorted(predictions_df.collect())]


def test_held_out_predictions_are_accurate_and_calibrated(spark, corpus_dir):
    labels_df = spark.read.parquet(f"{corpus_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    rows = identify_languages(spark, corpus_dir).join(labels_df, "doc_id").collect()
    held_out = [row for row in rows if row.held_out]
    accuracy = np.mean([row.lang == row.lang_pred for row in held_out])
    assert len(rows) == labels_df.count() and 0.2 < len(held_out) / len(rows) < 0.3
    assert accuracy >= 0.98
    assert abs(np.mean([row.score for row in held_out]) - accuracy) < 0.02


def test_probabilities_match_reference_tf_idf_implementation(spark, table, documents):
    def count_features(text):
        normalized = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
        counts = Counter()
        for ngram in (
            normalized[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(normalized) - n + 1)
        ):
            ngram_hash = 0
            for character in ngram:
                ngram_hash = (
                    (ngram_hash ^ ngram_hash >> 15 ^ ord(character))
                    * 0x9E3779B1
                    % 2**32
                )
            counts[ngram_hash >> (32 - FEATURE_BITS)] += ngram != " "
        return +counts

    rows = [
        ("en", "The cat, the dog"),
        ("en", "through woods " * 20_000),
        ("de", "Über den Wald"),
        ("fr", "l'été 42"),
    ]
    classifier = train_classifier(
        table("lang string, text string", *rows), calibration_folds=100
    )
    doc_freqs = Counter(feature for _, text in rows for feature in count_features(text))
    idf = {
        feature: 1 + math.log((1 + len(rows)) / (1 + doc_freq))
        for feature, doc_freq in doc_freqs.items()
    }
    assert {
        feature: classifier.idf[feature] for feature in np.flatnonzero(classifier.idf)
    } == pytest.approx(idf)

    texts = ["the WOODS", "über-wald, the été", "zzz t"]
    weights = dict(zip(classifier.features, classifier.weights))
    for text, (language, score) in zip(
        texts,
        collect_predictions(
            spark, classifier._replace(temperature=2), documents(texts)
        ),
    ):
        tf_idf = {
            feature: (1 + math.log(count)) * idf.get(feature, 0)
            for feature, count in count_features(text).items()
        }
        exp_logits = np.exp(
            sum(weights.get(feature, 0) * x for feature, x in tf_idf.items())
            / math.hypot(*tf_idf.values())
            / 2
        )
        assert language == classifier.languages[exp_logits.argmax()]
        assert score == pytest.approx(exp_logits.max() / exp_logits.sum(), rel=1e-4)


def test_handles_null_empty_long_and_unseen_texts(spark, table, documents):
    english = "the cat and the dog went through the woods"
    german = "der hund und die katze gehen durch den wald"
    rows = [
        ("en", english),
        ("en", english),
        ("de", german),
        (None, "zzz"),
        ("de", None),
        ("en", ""),
    ]
    classifier = train_classifier(
        table("lang string, text string", *rows).withColumn("label", lit("x"))
    )
    german_after_long_prefix = "the " * 20 + "1 " * 200_000 + f"{german} " * 50
    predictions = collect_predictions(
        spark,
        classifier,
        documents([None, "", "12 + 3!", "THE WOODS", german_after_long_prefix, "漢字"]),
    )
    assert predictions[:3] == [("und", 0.0)] * 3
    assert [language for language, _ in predictions[3:5]] == ["en", "de"]
    assert predictions[5] == ("de", 0.5)


def test_predicts_undetermined_without_training_labels(spark, table, documents):
    classifier = train_classifier(table("lang string, text string"))
    assert (
        collect_predictions(spark, classifier, documents(["some words", None]))
        == [("und", 0.0)] * 2
    )
    assert (
        collect_sorted_rows(
            documents([]).select(make_language_predictor(spark, classifier)("text"))
        )
        == []
    )


def test_l1_penalty_zeroes_weights_and_l2_penalty_shrinks_them():
    weights = FtrlParams(alpha=0.5, beta=1.0, l1=1.0, l2=2.0).weights(
        np.array([0.9, -1.0, 5.0, -3.0]), np.full(4, 4.0)
    )
    assert weights.tolist() == pytest.approx([0, 0, -4 / 8, 2 / 8])
