"""A stupid-backoff language model stored as a table: count a corpus once, then score any other corpus with one join.

Scoring a word directly needs the counts of all its n-grams and their contexts in one row, but the log score decomposes
into a sum. Start from the log of one over the corpus size. Each n-gram ending at the word then adds the log of the
backoff factor if it is unseen, and otherwise its *lift*: the log ratio of its relative frequency to that of its suffix
(the n-gram without its first word). Lifts are stored with the counts, so n-grams can be exploded, joined and summed in
any order.

``language_model`` computes the same scores in one job with smaller shuffles, but does not persist a model.
"""

import math
from collections.abc import Callable
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    lit,
    log10,
    md5,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    translate,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from reelgap.llm.text import WORD_PATTERN
from reelgap.operators.skew import skew_aware_join
from reelgap.sources.scratch import materialize

# Number of most frequent n-grams whose lifts are broadcast (4 MB).
BROADCAST_NGRAMS = 250_000


def count_ngrams(docs: DataFrame, order: int = 3) -> DataFrame:
    """Build a model from ``text``: ``n, ngram, count, lift, order`` per distinct n-gram; ``ngram`` is its 64-bit hash.

    An extra row with ``n`` = 0 holds the total word count, even for empty input. Nothing is pruned. A null text has no
    words, duplicate rows are each counted, and other columns are ignored. Each text must fit in a single task.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    tokenized = docs.select(_words().alias("words"))
    count = col("count")
    unigrams = materialize(
        tokenized.select(explode(_ngram_hashes(1)).alias("ngram"))
        .groupBy("ngram")
        .count(),
        "1-grams",
    )
    total = unigrams.agg(coalesce(F.sum(count), lit(0)).alias("count"))
    log_total = math.log10(max(total.first()[0], 1))
    levels = [
        total,
        unigrams.withColumns(
            {"lift": log10(count), "log_share": log10(count) - log_total}
        ),
    ]

    for n in range(2, order + 1):
        hashes = _map_ngram_starts(
            n,
            lambda start: struct(
                _ngram_hash(start, n),
                _ngram_hash(start, n - 1),
                _ngram_hash(start + 1, n - 1),
            ),
        )
        ngrams = tokenized.select(inline(hashes)).toDF("ngram", "context", "ending")
        ngrams = materialize(
            ngrams.groupBy("ngram", "context", "ending").count(), f"{n}-gram-counts"
        )
        contexts = levels[-1].select("ngram", "count").toDF("context", "context_count")
        suffixes = (
            levels[-1].select("ngram", "log_share").toDF("ending", "ending_log_share")
        )
        joined = skew_aware_join(
            skew_aware_join(ngrams, contexts, "context"), suffixes, "ending"
        )
        log_rel_freq = log10(count / col("context_count"))
        lift = (log_rel_freq - col("ending_log_share")).alias("lift")
        levels.append(
            materialize(
                joined.select("ngram", "count", lift, log_rel_freq.alias("log_share")),
                f"{n}-grams",
            )
        )

    levels_with_n = [level.withColumn("n", lit(n)) for n, level in enumerate(levels)]
    model = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), levels_with_n
    )
    # Decimal addition is exact, so scores do not depend on the order in which n-grams are aggregated.
    return model.select(
        "n",
        "ngram",
        "count",
        col("lift").cast("decimal(18,15)"),
        lit(order).alias("order"),
    )


def save_model(model: DataFrame, table: str, n_buckets: int) -> DataFrame:
    """Save a model as a new catalog table, bucketed by n-gram hash so that scoring does not need to shuffle it."""
    model.repartition(n_buckets, "ngram").write.bucketBy(n_buckets, "ngram").sortBy(
        "ngram"
    ).saveAsTable(table)
    return model.sparkSession.table(table)


def score_with_model(
    docs: DataFrame, model: DataFrame, backoff: float = 0.4
) -> DataFrame:
    """Return ``doc_id, n_words, n_unseen, log10_score, perplexity`` for each row of ``doc_id, text``.

    A null text, or one without words, has a score of 0 and a null perplexity. Duplicate rows are preserved.
    Other columns are ignored, an empty input returns no rows, and each text must fit in a single task.
    """
    n_corpus_words, order = model.filter(col("n") == 0).select("count", "order").first()
    # Deduplicate so that identical texts are scored only once.
    text_hash = unhex(md5("text")).alias("text_hash")
    texts = docs.select(col("doc_id").cast("long"), text_hash, "text")
    distinct_texts = materialize(
        texts.select("text_hash", "text").distinct(), "texts"
    ).withColumn("words", _words())

    ngrams_by_order = distinct_texts.select(
        "text_hash", posexplode(array(*map(_ngram_hashes, range(1, order + 1))))
    )
    ngrams = ngrams_by_order.select(
        "text_hash", (col("pos") == 0).alias("is_word"), explode("col").alias("ngram")
    )
    frequent_lifts = (
        model.orderBy(desc("count"), "ngram")
        .limit(BROADCAST_NGRAMS)
        .select("ngram", "lift")
    )
    frequent_lifts = broadcast(materialize(frequent_lifts, "frequent-ngrams"))
    rare_matches = skew_aware_join(
        ngrams.join(frequent_lifts, "ngram", "left_anti"),
        model.select("ngram", "lift"),
        "ngram",
    )
    text_gains = (
        ngrams.join(frequent_lifts, "ngram")
        .unionByName(rare_matches)
        .groupBy("text_hash")
    )
    gain = F.sum("lift").cast("double") - F.count("*") * math.log10(backoff)
    text_gains = text_gains.agg(gain.alias("gain"), count_if("is_word").alias("n_seen"))

    # The gain is added to a baseline score that treats all of the text's n-grams as unseen.
    word_counts = texts.select(
        "doc_id", "text_hash", size(_words()).cast("long").alias("n_words")
    )
    totals = skew_aware_join(
        word_counts, materialize(text_gains, "gains"), "text_hash", "left"
    ).fillna(0, ["gain", "n_seen"])
    n_words = col("n_words")
    n_ngrams = sum(
        greatest(n_words - context_length, lit(0)) for context_length in range(order)
    )
    score = (
        col("gain")
        + n_ngrams * math.log10(backoff)
        - n_words * math.log10(max(n_corpus_words, 1))
    )
    return totals.select(
        "doc_id",
        n_words,
        (n_words - col("n_seen")).alias("n_unseen"),
        score.alias("log10_score"),
        F.pow(lit(10.0), -try_divide(score, n_words)).alias("perplexity"),
    )


def _words() -> Column:
    lowercased = translate(coalesce("text", lit("")), ascii_uppercase, ascii_lowercase)
    return regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)


def _ngram_hash(start: Column, n: int) -> Column:
    return xxhash64(F.slice("words", start, n))


def _map_ngram_starts(n: int, value: Callable[[Column], Column]) -> Column:
    """Apply ``value`` to the 1-based start position of each n-gram in ``words``. Return null if there are none."""
    last_start = size("words") - (n - 1)
    return when(last_start > 0, transform(sequence(lit(1), last_start), value))


def _ngram_hashes(n: int) -> Column:
    return _map_ngram_starts(n, lambda start: _ngram_hash(start, n))
