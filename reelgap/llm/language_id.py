"""Identify the language of texts with sparse multinomial logistic regression.

Features are TF-IDF weights of hashed character 1- to 3-grams. Document frequencies come from every
labelled text. The weights are fitted on a bounded sample by FTRL-Proximal (McMahan et al., 2013), whose
elastic-net penalty leaves most of them at zero, and a temperature is then fitted on a calibration split.
"""

import math
import unicodedata
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    arrow_udf,
    avg,
    col,
    crc32,
    explode,
    greatest,
    length,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from reelgap.llm.text import SPACE, fold_characters, slice_batch
from reelgap.sources.scratch import materialize

UNDETERMINED = "und"
FEATURE_BITS = 18
N_FEATURES = 1 << FEATURE_BITS
MAX_NGRAM_LENGTH = 3
FEATURE_SLICE_BYTES = 256 << 10
EXAMPLES_PER_SHARD = 5000
EXCERPT_CHARS = (12, 80)


class FtrlParams(NamedTuple):
    """FTRL hyperparameters: the learning rate ``alpha / (beta + sqrt(squared gradients))`` and L1/L2 penalties."""

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the weights from the adjusted gradient sums ``z`` and the squared gradient sums ``n``."""
        thresholded_z = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded_z / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


class LanguageClassifier(NamedTuple):
    """Sparse linear model. ``weights`` has one row per non-zero feature in ``features`` and one column per language."""

    languages: list[str]
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the calibrated logits of each text and a mask of the texts that contain a letter."""
        feature_to_row = np.full(N_FEATURES, -1, np.int32)
        feature_to_row[self.features] = np.arange(len(self.features))
        logits = np.zeros((len(texts), len(self.languages)))
        has_letters = np.zeros(len(texts), bool)
        for chunk in slice_batch(texts, FEATURE_SLICE_BYTES):
            text_idx, feature_idx, values = _tf_idf(texts[chunk], self.idf)
            has_letters[chunk][text_idx] = True
            rows = feature_to_row[feature_idx]
            active = np.flatnonzero(rows >= 0)
            text_starts = np.flatnonzero(np.diff(text_idx[active], prepend=-1))
            products = self.weights.take(rows[active], axis=0) * values[active, None]
            logits[chunk][text_idx[active[text_starts]]] = np.add.reduceat(
                products, text_starts
            )
        return logits / self.temperature, has_letters


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on three quarters of the documents and predict the language of all of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    predict = make_language_predictor(
        spark, train_classifier(docs.filter(~is_held_out()))
    )
    predictions = docs.select(
        "doc_id", is_held_out().alias("held_out"), predict("text").alias("language")
    )
    return predictions.select(
        "doc_id", "held_out", "language.lang_pred", "language.score"
    )


def is_held_out() -> Column:
    """Return a predicate for the deterministic 25% holdout split used to measure accuracy.

    It is null for a row without an id, which gets a prediction but is excluded from training and evaluation.
    """
    return crc32(col("doc_id").cast("string")) % 4 == 2


def make_language_predictor(
    spark: SparkSession, classifier: LanguageClassifier
) -> Callable[[Column | str], Column]:
    """Build a UDF that maps a full text to ``struct(lang_pred, score)``: the top language and its probability.

    The UDF returns ``("und", 0.0)`` if the text is null or has no letters, or if the classifier has no
    languages. Ties are broken alphabetically.
    """
    broadcast_model = spark.sparkContext.broadcast(tuple(classifier))

    @arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        model = LanguageClassifier(*broadcast_model.value)
        logits, has_letters = model.logits(texts)
        language = np.full(len(texts), UNDETERMINED, object)
        score = np.zeros(len(texts))
        if model.languages:
            probabilities = _softmax(logits[has_letters])
            language[has_letters] = np.array(model.languages, object)[
                probabilities.argmax(axis=1)
            ]
            score[has_letters] = probabilities.max(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(language, pa.string()), pa.array(score)], ["lang_pred", "score"]
        )

    return predict


def train_classifier(
    docs: DataFrame,
    texts_per_language: int = 4000,
    epochs: int = 3,
    ftrl: FtrlParams = FtrlParams(),
    calibration_folds: int = 8,
) -> LanguageClassifier:
    """Fit a classifier to rows of ``text, lang``, on about ``texts_per_language`` distinct texts of each language.

    Rows without a language or without a letter are ignored, as are other columns. Sampled texts are
    deduplicated. If no rows remain, the classifier has no languages. One text in ``calibration_folds`` is held out
    to fit the temperature, except in languages with fewer texts than that, which need all of them for training.
    """
    spark = docs.sparkSession
    labelled = docs.filter(col("lang").isNotNull()).select("lang", "text")
    lang_counts = dict(labelled.groupBy("lang").count().collect())
    languages = sorted(lang_counts)
    labelled = labelled.filter(col("text").rlike(r"\p{L}"))
    idf = _inverse_document_frequencies(labelled)
    if not idf.any():
        return LanguageClassifier(
            [], idf, np.zeros(0, np.int64), np.zeros((0, 0), np.float32)
        )

    # Sample by text hash so that duplicates of a text always land in the same split.
    label = (array_position(lit(languages), col("lang")) - 1).cast("int")
    sample_fraction = lit(
        [texts_per_language / lang_counts[language] for language in languages]
    )[label]
    sample = labelled.filter(
        pmod(xxhash64("text"), lit(1 << 40)) < sample_fraction * (1 << 40)
    ).distinct()

    # Long texts are easy to classify and soon stop contributing gradient, so augment each with a short excerpt.
    row_hash, (min_chars, max_chars) = xxhash64("text", "lang"), EXCERPT_CHARS
    excerpt = col("text").substr(
        pmod(row_hash, greatest(length("text") - min_chars, lit(1))) + 1,
        pmod(shiftright(row_hash, 32), lit(max_chars - min_chars)) + min_chars,
    )
    n_sampled = sum(min(count, texts_per_language) for count in lang_counts.values())
    can_calibrate = lit(
        [lang_counts[language] >= calibration_folds for language in languages]
    )[label]
    examples = sample.select(
        label.alias("label"),
        (
            can_calibrate
            & (pmod(shiftright(row_hash, 48), lit(calibration_folds)) == 0)
        ).alias("calibrates"),
        pmod(
            shiftright(row_hash, 16), lit(math.ceil(2 * n_sampled / EXAMPLES_PER_SHARD))
        ).alias("shard"),
        explode(array_distinct(array("text", excerpt))).alias("text"),
    )
    examples = materialize(examples, "language-examples")

    weights = _fit_weights(
        examples.filter(~col("calibrates")), idf, len(languages), epochs, ftrl
    )
    features = np.flatnonzero(weights.any(axis=1))
    classifier = LanguageClassifier(languages, idf, features, weights[features])
    broadcast_model = spark.sparkContext.broadcast(tuple(classifier))

    @arrow_udf("array<double>")
    def compute_logits(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(LanguageClassifier(*broadcast_model.value).logits(texts)[0]),
            pa.list_(pa.float64()),
        )

    calibration_rows = (
        examples.filter(col("calibrates"))
        .select("label", compute_logits("text").alias("logits"))
        .collect()
    )
    if not calibration_rows:
        return classifier
    labels, logits = map(np.array, zip(*calibration_rows))
    return classifier._replace(temperature=_fit_temperature(logits, labels))


def _inverse_document_frequencies(labelled: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of every feature over all texts. Unseen features get 0."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra slot after the last feature holds the total number of texts.
        counts = np.zeros(N_FEATURES + 1, np.int64)
        for batch in batches:
            counts[N_FEATURES] += batch.num_rows
            for chunk in slice_batch(batch["text"], FEATURE_SLICE_BYTES):
                np.add.at(counts, _count_ngrams(batch["text"][chunk])[1], 1)
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "n_texts": counts[counts > 0]}
        )

    partial_counts = labelled.select("text").mapInArrow(
        count_partition, "feature long, n_texts long"
    )
    totals = (
        partial_counts.groupBy("feature")
        .agg(F.sum("n_texts").alias("n_texts"))
        .toArrow()
    )
    counts = np.zeros(N_FEATURES + 1)
    counts[totals["feature"].to_numpy()] = totals["n_texts"].to_numpy()
    doc_freq, n_texts = counts[:-1], counts[-1]
    return np.where(doc_freq > 0, 1 + np.log((1 + n_texts) / (1 + doc_freq)), 0).astype(
        np.float32
    )


def _fit_weights(
    examples: DataFrame,
    idf: np.ndarray,
    n_languages: int,
    epochs: int,
    ftrl: FtrlParams,
) -> np.ndarray:
    """Fit the weights. Each epoch runs FTRL on every shard from the broadcast state, then averages the updates."""
    sc = examples.sparkSession.sparkContext
    seen_features = np.flatnonzero(idf)
    z, n = np.zeros((2, len(seen_features), n_languages))

    for epoch in range(epochs):
        broadcast_state = sc.broadcast((idf, z, n))

        def train_shard(shard: pa.Table) -> pa.Table:
            idf, initial_z, initial_n = broadcast_state.value
            z, n = initial_z.copy(), initial_n.copy()
            feature_to_row = np.cumsum(idf > 0) - 1
            shard = shard.sort_by([("turn", "ascending"), ("label", "ascending")])
            texts = shard["text"].combine_chunks()
            labels = shard["label"].to_numpy()
            for chunk in slice_batch(texts, FEATURE_SLICE_BYTES):
                text_idx, feature_idx, values = _tf_idf(texts[chunk], idf)
                text_idx = text_idx[values > 0]
                feature_idx = feature_idx[values > 0]
                values = values[values > 0]
                offsets = np.searchsorted(text_idx, np.arange(len(labels[chunk]) + 1))
                for label, start, end in zip(labels[chunk], offsets, offsets[1:]):
                    rows = feature_to_row[feature_idx[start:end]]
                    x = values[start:end]
                    prev_z = z.take(rows, axis=0)
                    prev_n = n.take(rows, axis=0)
                    weights = ftrl.weights(prev_z, prev_n)
                    error = _softmax(x @ weights)
                    error[label] -= 1
                    gradient = np.outer(x, error)
                    n[rows] = new_n = prev_n + gradient**2
                    z[rows] = (
                        prev_z
                        + gradient
                        - (np.sqrt(new_n) - np.sqrt(prev_n)) / ftrl.alpha * weights
                    )
            changed = np.flatnonzero(n != initial_n)
            return pa.table(
                {
                    "cell": changed,
                    "z": (z - initial_z).ravel()[changed],
                    "n": (n - initial_n).ravel()[changed],
                }
            )

        shuffled = examples.select(
            "shard", "label", "text", xxhash64("text", lit(epoch)).alias("turn")
        )
        updates = shuffled.groupBy("shard").applyInArrow(
            train_shard, "cell long, z double, n double"
        )
        mean_update = (
            updates.groupBy("cell")
            .agg(avg("z").alias("z"), avg("n").alias("n"))
            .toArrow()
        )
        broadcast_state.unpersist()
        z.flat[mean_update["cell"].to_numpy()] += mean_update["z"].to_numpy()
        n.flat[mean_update["cell"].to_numpy()] += mean_update["n"].to_numpy()

    weights = np.zeros((N_FEATURES, n_languages), np.float32)
    weights[seen_features] = ftrl.weights(z, n)
    return weights


def _fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that minimises log loss. Label smoothing stops an error-free sample driving it to zero."""
    smoothing = 1 / (len(labels) + 2)
    targets = (
        np.eye(logits.shape[1])[labels] * (1 - smoothing) + smoothing / logits.shape[1]
    )
    candidates = np.geomspace(0.1, 10, 81)
    losses = [
        -(targets * np.log(_softmax(logits / candidate) + 1e-300)).sum()
        for candidate in candidates
    ]
    return float(candidates[np.argmin(losses)])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _normalize_character(character: str) -> str:
    if character.isalpha():
        return character.lower()[0]
    return "" if unicodedata.category(character).startswith("M") else " "


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return n-gram counts as COO arrays (text index, feature, count), sorted by text. Non-letters are normalised out."""
    code_points, offsets = fold_characters(texts, _normalize_character)
    text_prefix = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS, np.diff(offsets)
    )
    hashes = np.zeros(len(code_points), np.uint32)
    keys = []
    for shift in range(MAX_NGRAM_LENGTH):
        n_ngrams = max(len(code_points) - shift, 0)
        hashes = (
            hashes[:n_ngrams] ^ (hashes[:n_ngrams] >> 15) ^ code_points[shift:]
        ) * np.uint32(0x9E3779B1)
        is_valid = (
            text_prefix[:n_ngrams] == text_prefix[shift:]
            if shift
            else code_points != SPACE
        )
        keys.append(
            (text_prefix[:n_ngrams] | (hashes >> (32 - FEATURE_BITS)))[is_valid]
        )
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    return (
        (keys >> FEATURE_BITS).astype(np.intp),
        (keys & (N_FEATURES - 1)).astype(np.intp),
        counts,
    )


def _tf_idf(
    texts: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sublinear TF-IDF weights, L2-normalised per text, in the same format as ``_count_ngrams``."""
    text_idx, feature_idx, counts = _count_ngrams(texts)
    values = (1 + np.log(counts.astype(np.float32))) * idf[feature_idx]
    norms = np.sqrt(np.bincount(text_idx, values * values, len(texts))).astype(
        np.float32
    )
    return text_idx, feature_idx, values / np.maximum(norms, np.float32(1e-9))[text_idx]
