"""Score documents with a stupid-backoff n-gram model of the whole corpus (Brants et al., 2007).

The job is three relational steps: explode the documents into n-grams, join those to count tables that
are partitioned by n-gram hash, and sum the log scores per document. No count table is ever broadcast
or collected, and none is pruned in a way that changes a score.

Shuffling one row per n-gram would take more than ten times the corpus size, so n-grams are packed into arrays:

1. Documents are hash-partitioned into *batches* of about a million words. Each batch explodes and
   pre-aggregates its n-grams, then sends each distinct one to its *shard*. A shard therefore receives
   an n-gram at most once per batch, regardless of its frequency.
2. Each shard aggregates its requests into its partition of the count table, joins that back to the
   requests, and returns the corpus counts to each batch in request order.
3. Each batch aligns the responses with its words and sums the scores.

Unigrams and bigrams are looked up in the same round. A longer n-gram is requested only if its prefix and
suffix (n-1)-grams both occur in another document, since it cannot occur there otherwise.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, pmod, try_divide, xxhash64

from reelgap.llm.text import WORD_PATTERN, WORDS_ONLY_TABLE, ngram_hashes, split_words

# In a shard of a million n-grams, 48-bit fingerprints collide for about one n-gram in 300 million.
FINGERPRINT_BYTES = 6
# Maximum tasks per shuffle partition. Above this, each task processes several batches or shards sequentially.
TASKS_PER_PARTITION = 4

REQUEST_SCHEMA = "shard long, batch long, n long, fingerprints binary, counts binary"
RESPONSE_SCHEMA = "shard long, batch long, n long, counts binary"
SCORE_SCHEMA = "doc_id long, n_words long, n_unseen long, log10_score double"

TRIGRAM_SCORES_SQL = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '{WORD_PATTERN}') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS w, generate_subscripts(words, 1) AS place FROM texts
), grams AS (
    SELECT *, lag(w) OVER doc AS v, lag(w, 2) OVER doc AS u
    FROM placed WINDOW doc AS (PARTITION BY doc_id ORDER BY place)
), elsewhere AS (
    SELECT doc_id, place,
        greatest(count(*) OVER () - count(*) OVER (PARTITION BY doc_id), 1) AS c0,
        count(*) OVER (PARTITION BY w) - count(*) OVER (PARTITION BY w, doc_id) AS c1,
        count(*) OVER (PARTITION BY v, w) - count(*) OVER (PARTITION BY v, w, doc_id) AS c2,
        count(*) OVER (PARTITION BY u, v, w) - count(*) OVER (PARTITION BY u, v, w, doc_id) AS c3
    FROM grams
), scored AS (
    SELECT doc_id, c1 = 0 AS unseen, log10(CASE
        WHEN place > 2 AND c3 > 0 THEN c3 / lag(c2) OVER doc
        WHEN place > 1 AND c2 > 0 THEN pow(0.4, least(place, 3) - 2) * c2 / lag(c1) OVER doc
        WHEN c1 > 0 THEN pow(0.4, least(place, 3) - 1) * c1 / c0
        ELSE pow(0.4, least(place, 3)) / c0 END) AS score
    FROM elsewhere WINDOW doc AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(score) AS n_words, count(*) FILTER (unseen) AS n_unseen,
    coalesce(sum(score), 0) AS log10_score, pow(10, -avg(score)) AS perplexity
FROM texts LEFT JOIN scored USING (doc_id) GROUP BY doc_id
"""


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model of all the other documents."""
    return score_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))


def score_documents(
    docs: DataFrame,
    training: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
    batch_words: int = 1_000_000,
) -> DataFrame:
    """Return ``doc_id, n_words, n_unseen, log10_score, perplexity`` for each row of ``doc_id, text``.

    A word scores ``count(context, word) / count(context)`` for the longest context, of up to
    ``order - 1`` words, with which it was seen, times ``backoff`` for each context word dropped.
    An out-of-vocabulary word backs off once more, to a count of one. Counts come from ``training``, a separate
    DataFrame of ``doc_id, text``. If it is omitted, they are leave-one-out counts over ``docs``, so that a
    document cannot inflate its own score through repetition.

    A null text, or one without words, has a score of 0 and a null perplexity. Duplicate rows are treated
    as separate documents. Other columns are ignored, and empty input gives an empty result.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    columns = col("doc_id").cast("long"), "text"
    texts = docs.select(
        *columns, lit(True).alias("scored"), lit(training is None).alias("counted")
    )
    if training is not None:
        texts = texts.unionByName(
            training.select(
                *columns, lit(False).alias("scored"), lit(True).alias("counted")
            )
        )

    @arrow_udf("long")
    def count_words(texts: pa.Array) -> pa.Array:
        raw = texts.fill_null("").cast(pa.binary()).to_numpy(zero_copy_only=False)
        return pa.array(
            [len(text.translate(WORDS_ONLY_TABLE).split()) for text in raw], pa.int64()
        )

    doc_lengths = texts.select("counted", count_words("text").alias("n_words"))
    word_totals = dict(doc_lengths.groupBy("counted").sum("n_words").collect())
    corpus_words = word_totals.get(True) or 0
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_shards = max(
        n_partitions, math.ceil(sum(filter(None, word_totals.values())) / batch_words)
    )
    n_tasks = min(n_shards, TASKS_PER_PARTITION * n_partitions)

    @arrow_udf("binary")
    def compress_words(texts: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(level=1)
        raw = texts.fill_null("").cast(pa.binary()).to_numpy(zero_copy_only=False)
        return pa.array(
            [compressor.compress(text.translate(WORDS_ONLY_TABLE)) for text in raw],
            pa.binary(),
        )

    def build_initial_requests(documents: pa.Table) -> pa.Table:
        batch = _DocumentBatch(documents, None, corpus_words)
        return pa.concat_tables(
            batch.requests(n, n_shards) for n in range(1, min(order, 2) + 1)
        )

    def build_next_requests(documents: pa.Table, responses: pa.Table) -> pa.Table:
        batch = _DocumentBatch(documents, responses, corpus_words)
        return batch.requests(len(batch.elsewhere), n_shards)

    def sum_scores(documents: pa.Table, responses: pa.Table) -> pa.Table:
        return _DocumentBatch(documents, responses, corpus_words).scores(order, backoff)

    def look_up_counts(requests: DataFrame) -> DataFrame:
        shards = requests.repartition(n_tasks, "shard").groupBy("shard", "n")
        return shards.applyInArrow(_count_and_join, RESPONSE_SCHEMA).repartition(
            n_tasks, "batch"
        )

    # Shuffle the documents once; every step below reuses this exchange.
    batches = texts.select(
        pmod(xxhash64("doc_id"), lit(n_shards)).alias("batch"),
        "doc_id",
        "scored",
        "counted",
        compress_words("text").alias("words"),
    ).repartition(n_tasks, "batch")

    responses = look_up_counts(
        batches.groupBy("batch").applyInArrow(build_initial_requests, REQUEST_SCHEMA)
    )
    for _ in range(3, order + 1):
        requests = (
            batches.groupBy("batch")
            .cogroup(responses.groupBy("batch"))
            .applyInArrow(build_next_requests, REQUEST_SCHEMA)
        )
        responses = responses.unionByName(look_up_counts(requests))

    scores = (
        batches.groupBy("batch")
        .cogroup(responses.groupBy("batch"))
        .applyInArrow(sum_scores, SCORE_SCHEMA)
    )
    return scores.withColumn(
        "perplexity", F.pow(lit(10.0), -try_divide("log10_score", "n_words"))
    )


class _DocumentBatch:
    """A tokenised batch of documents and the corpus counts looked up so far.

    ``elsewhere[n][i]`` is the training corpus count of the n-gram that ends at word ``i``, excluding occurrences
    in the document being scored.
    """

    def __init__(
        self, documents: pa.Table, responses: pa.Table | None, corpus_words: int
    ):
        decompressor = zstandard.ZstdDecompressor()
        texts = pa.array(
            map(decompressor.decompress, documents["words"].to_pylist()),
            pa.large_binary(),
        )
        words = split_words(texts.view(pa.large_string()))
        self.documents = documents
        self.hashes = words.hashes()
        self.owner = words.owners()
        self.lengths = np.diff(words.bounds)
        self.position = np.arange(len(self.owner)) - words.bounds[self.owner]
        self.counted = documents["counted"].to_numpy()
        exclude_self = self.counted & documents["scored"].to_numpy()
        self.elsewhere = [
            np.maximum(corpus_words - self.lengths * exclude_self, 1)[self.owner]
        ]

        for n in sorted(pc.unique(responses["n"]).to_pylist()) if responses else ():
            corpus_counts, _ = _decode_varints(
                responses.filter(pc.equal(responses["n"], n)).sort_by("shard")["counts"]
            )
            ends, keys = self._ngrams(n)
            ngram_idx = np.unique(keys, return_inverse=True)[1]
            doc_ngram_keys = self.owner[ends] * len(corpus_counts) + ngram_idx
            _, inverse, doc_counts = np.unique(
                doc_ngram_keys, return_inverse=True, return_counts=True
            )
            self.elsewhere.append(np.zeros(len(self.owner), np.int64))
            self.elsewhere[n][ends] = (
                corpus_counts[ngram_idx]
                - doc_counts[inverse] * exclude_self[self.owner[ends]]
            )

    def _ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the end positions and hashes of the n-grams that need a count lookup."""
        ends = np.flatnonzero(self.position >= n - 1)
        if n > 2:
            lower_order_seen = self.elsewhere[n - 1] > 0
            ends = ends[lower_order_seen[ends] & lower_order_seen[ends - 1]]
        return ends, ngram_hashes(self.hashes, n)[ends - (n - 1)]

    def requests(self, n: int, n_shards: int) -> pa.Table:
        """Build one request row per shard with the batch's distinct n-grams and their counts, sorted by hash."""
        ends, hashes = self._ngrams(n)
        keys, counts = np.unique(hashes, return_counts=True)
        np.subtract.at(
            counts, np.searchsorted(keys, hashes[~self.counted[self.owner[ends]]]), 1
        )
        key_shards = (keys >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)
        shards, starts = np.unique(key_shards.astype(np.int64), return_index=True)
        offsets = np.append(starts, len(keys))
        fingerprints = (
            keys.astype("<u8")
            .view(np.uint8)
            .reshape(-1, 8)[:, :FINGERPRINT_BYTES]
            .ravel()
        )
        return pa.table(
            {
                "shard": shards,
                "batch": np.full(len(shards), self.documents["batch"][0].as_py()),
                "n": np.full(len(shards), n),
                "fingerprints": _to_binary_array(
                    fingerprints, offsets * FINGERPRINT_BYTES
                ),
                "counts": _encode_varints(counts, offsets),
            }
        )

    def scores(self, order: int, backoff: float) -> pa.Table:
        """Score documents from the lowest order up: a seen n-gram replaces a word's score, an unseen one discounts it."""
        counts = self.elsewhere + [np.zeros(len(self.owner), np.int64)] * order
        word_scores = 1.0 / counts[0]
        for n in range(1, order + 1):
            word_scores[self.position >= n - 1] *= backoff
            seen = np.flatnonzero(counts[n])
            word_scores[seen] = counts[n][seen] / counts[n - 1][seen - (n > 1)]
        n_docs = len(self.lengths)
        return pa.table(
            {
                "doc_id": self.documents["doc_id"],
                "n_words": self.lengths,
                "n_unseen": np.bincount(self.owner[counts[1] == 0], minlength=n_docs),
                "log10_score": np.bincount(
                    self.owner, np.log10(word_scores), n_docs
                ).astype(np.float64),
            }
        ).filter(self.documents["scored"])


def _count_and_join(requests: pa.Table) -> pa.Table:
    """Aggregate one shard's n-grams into its count table and return the corpus count of every requested n-gram."""
    fingerprint_bytes, _ = _from_binary_array(requests["fingerprints"])
    keys = np.zeros((len(fingerprint_bytes) // FINGERPRINT_BYTES, 8), np.uint8)
    keys[:, :FINGERPRINT_BYTES] = fingerprint_bytes.reshape(-1, FINGERPRINT_BYTES)
    batch_counts, offsets = _decode_varints(requests["counts"])

    unique_keys, ngram_idx = np.unique(
        keys.view(np.uint64).ravel(), return_inverse=True
    )
    count_table = np.zeros(len(unique_keys), np.int64)
    np.add.at(count_table, ngram_idx, batch_counts)
    return requests.select(["shard", "batch", "n"]).append_column(
        "counts", _encode_varints(count_table[ngram_idx], offsets)
    )


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _from_binary_array(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    blobs = column.to_numpy()
    return np.frombuffer(b"".join(blobs), np.uint8), np.cumsum([0, *map(len, blobs)])


def _encode_varints(values: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
    """Encode counts as little-endian base-128 varints, setting the high bit on the first byte. Most fit in one byte."""
    widths = 1 + np.searchsorted(128 ** np.arange(1, 9), values, side="right")
    byte_offsets = np.append(0, np.cumsum(widths))
    digit_idx = np.arange(byte_offsets[-1]) - np.repeat(byte_offsets[:-1], widths)
    digits = ((np.repeat(values, widths) >> 7 * digit_idx) & 127).astype(np.uint8)
    digits[byte_offsets[:-1]] |= 128
    return _to_binary_array(digits, byte_offsets[row_offsets])


def _decode_varints(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    digits, offsets = _from_binary_array(column)
    starts = np.flatnonzero(digits >= 128)
    digit_idx = np.arange(len(digits)) - np.repeat(
        starts, np.diff(starts, append=len(digits))
    )
    return np.add.reduceat(
        (digits & 127).astype(np.int64) << 7 * digit_idx, starts
    ), np.searchsorted(starts, offsets)
