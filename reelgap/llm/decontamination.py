"""Find benchmark text in documents with a prefix-filtered set join (Chaudhuri et al., 2006; Xiao et al., 2008).

Each benchmark item is split into sliding windows of words, and each window is represented as a set of word shingles
with their offsets. A document span contains the window if enough shingles match at the same offsets. If up to ``m``
shingles may be missing, at least one of any ``m + 1`` must match, so only each window's ``m + 1`` rarest shingles
are joined to the documents. Length and position filters then prune the candidates, and the rest are verified
against the actual words.

The corpus is read once and never shuffled. A fixed-size bitset filter applies the same length bound during
the scan, so only passages with enough benchmark shingles reach the join, regardless of the benchmark's size.
Documents with identical passages at identical positions, such as exact copies, are deduplicated before the join.
"""

import math
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    arrow_udf,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    sha2,
    shiftright,
    sort_array,
    struct,
    to_json,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from reelgap.llm.text import (
    WORD_PATTERN,
    WORDS_ONLY_TABLE,
    ngram_hashes,
    slice_batch,
    split_words,
)
from reelgap.operators.skew import skew_aware_join
from reelgap.sources.scratch import materialize

FILTER_BITS = 26

CONTAMINATION_SQL = rf"""
WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), '{WORD_PATTERN}') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM texts WHERE item_id IS NOT NULL AND len(words) > 0
), placed AS (
    SELECT doc_id, item_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS start FROM texts
), ahead AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id, item_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
        AS following
    FROM placed
), stretches AS (
    SELECT doc_id, item_id, size, start, following[1:size] AS stretch
    FROM ahead JOIN sizes ON size <= len(following) AND (doc_id IS NOT NULL OR size = least(n_words, 10))
), hit_words AS (
    SELECT d.doc_id, b.item_id::VARCHAR AS item, unnest(range(d.start, d.start + d.size)) AS place
    FROM stretches d JOIN stretches b USING (stretch) WHERE d.doc_id IS NOT NULL AND b.item_id IS NOT NULL
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a ten-word benchmark window, and hash the matched item ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    containment_pct: int = 100,
) -> DataFrame:
    """Return ``doc_id, n_words, n_hit, spans, item_ids, text_hash`` for each row of ``doc_id, text``.

    ``benchmark`` has columns ``item_id, text``. A window is ``window_words`` consecutive words of an item, or the whole
    item if it is shorter; ASCII case and punctuation are ignored. A window matches where at least ``containment_pct``
    percent of its shingles appear at the same offsets. ``spans`` holds the merged matches as zero-based, end-exclusive
    word positions ``(start, end)``, and ``n_hit`` is the number of words they cover.

    Null text is treated as empty in both inputs. Items with a null id still match but are omitted from ``item_ids``,
    and duplicate items count once. Each row is evaluated on its own text, even if its id is null or duplicated;
    ``text_hash``, the ``xxhash64`` of the text, distinguishes such rows. Other columns are ignored, and an empty
    ``docs`` returns no rows.
    """
    if not 0 < containment_pct <= 100:
        raise ValueError("containment_pct must be above 0 and at most 100")
    lower_text = translate("text", ascii_uppercase, ascii_lowercase)
    items = benchmark.select(
        "item_id", regexp_extract_all(lower_text, lit(WORD_PATTERN), 0).alias("words")
    )
    items = items.filter(F.size("words") > 0)
    window_size = least(F.size("words"), lit(window_words))
    item_windows = items.select(
        "item_id", explode(_word_ngrams(col("words"), window_size)).alias("window")
    )
    item_windows = materialize(item_windows.distinct(), "benchmark-windows")

    size = F.size("window")
    width = least(size, lit(shingle_words))
    n_required = ceil((size - width + 1) * containment_pct / 100)
    windows = item_windows.select("window").distinct()
    window_shingles = windows.select(
        "window",
        posexplode(_word_ngrams(col("window"), width)).alias("offset", "shingle"),
    )

    sizes = [row[0] for row in item_windows.select(size).distinct().collect()]
    scanned = _extract_candidate_passages(
        docs,
        _build_shingle_filter(window_shingles),
        sizes,
        shingle_words,
        containment_pct,
    )
    # Matches depend only on the passages, so deduplicate documents by passage digest (the "quoter" column).
    passages_digest = when(
        F.size("passages") > 0, unhex(sha2(to_json("passages"), 256))
    )
    scanned = materialize(scanned.withColumn("quoter", passages_digest), "passages")
    candidates = scanned.filter(col("quoter").isNotNull())
    deduped = materialize(
        candidates.select("quoter", "passages").dropDuplicates(["quoter"]),
        "distinct-passages",
    )

    # Attach to each shingle only the context words that a window containing it could cover.
    widths = lit(sorted({min(n_words, shingle_words) for n_words in sizes})).cast(
        "array<int>"
    )
    passages = deduped.select("quoter", inline("passages")).withColumn(
        "width", explode(widths)
    )
    passages = passages.filter(F.size("words") >= col("width"))
    exploded = passages.select(
        "*",
        posexplode(_word_ngrams(col("words"), col("width"))).alias("place", "shingle"),
    )
    n_before = least("place", lit(window_words - 1))
    doc_shingles = exploded.select(
        "quoter",
        "shingle",
        (col("start") + col("place")).alias("position"),
        n_before.alias("n_before"),
        F.slice("words", col("place") - n_before + 1, n_before + window_words).alias(
            "context"
        ),
    )

    # Count shingle frequencies over the document passages, since those determine the size of the join.
    frequencies = doc_shingles.groupBy("shingle").agg(count("*").alias("frequency"))
    rarest_first = Window.partitionBy("window").orderBy(
        col("frequency").asc_nulls_first(), "shingle", "offset"
    )
    with_frequency = skew_aware_join(window_shingles, frequencies, "shingle", "left")
    prefixes = with_frequency.withColumn(
        "rarity", row_number().over(rarest_first)
    ).filter(
        (col("rarity") <= (size - width + 1) - n_required + 1)
        & col("frequency").isNotNull()
    )
    prefixes = materialize(
        prefixes.select("shingle", "window", "offset"), "window-prefixes"
    )

    window_start = col("n_before") - col("offset")
    in_bounds = (window_start >= 0) & (window_start + size <= F.size("context"))
    doc_window = F.slice("context", window_start + 1, size)
    shingle_matches = zip_with(
        _word_ngrams(doc_window, width),
        _word_ngrams(col("window"), width),
        lambda x, y: x == y,
    )
    is_contained = when(
        in_bounds, F.size(array_remove(shingle_matches, False)) >= n_required
    )
    occurrences = skew_aware_join(doc_shingles, prefixes, "shingle").filter(
        is_contained
    )
    start = col("position") - col("offset")
    occurrences = materialize(
        occurrences.select(
            "quoter", "window", start.alias("start"), (start + size).alias("end")
        ),
        "occurrences",
    )

    by_position = Window.partitionBy("quoter").orderBy("start", "end")
    prev_end = F.max("end").over(by_position.rowsBetween(Window.unboundedPreceding, -1))
    with_span_id = occurrences.withColumn(
        "opens", prev_end.isNull() | (col("start") > prev_end)
    ).withColumn("span", count_if("opens").over(by_position))
    spans = with_span_id.groupBy("quoter", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    hits = spans.groupBy("quoter").agg(
        F.sum(col("end") - col("start")).alias("n_hit"),
        sort_array(collect_list(struct("start", "end"))).alias("spans"),
    )
    matched_items = skew_aware_join(
        occurrences.select("quoter", "window"), item_windows, "window"
    )
    hits = hits.join(
        matched_items.groupBy("quoter").agg(collect_set("item_id").alias("item_ids")),
        "quoter",
    )

    candidate_hits = skew_aware_join(
        candidates.drop("passages"), hits, "quoter", "left"
    )
    clean_docs = scanned.filter(col("quoter").isNull()).drop("passages")
    return candidate_hits.unionByName(clean_docs, allowMissingColumns=True).select(
        "doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("spans", array()).alias("spans"),
        coalesce(sort_array("item_ids"), array()).alias("item_ids"),
        "text_hash",
    )


def _word_ngrams(words: Column, size: Column) -> Column:
    """Return all n-grams of ``size`` words. The array must have at least ``size`` elements."""
    return transform(
        sequence(lit(1), F.size(words) - size + 1),
        lambda start: F.slice(words, start, size),
    )


def _filter_slots(shingle_hashes: np.ndarray) -> np.ndarray:
    return (shingle_hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _build_shingle_filter(window_shingles: DataFrame) -> np.ndarray:
    """Hash the benchmark shingles into a bitset of ``2 ** FILTER_BITS`` slots, returned as a byte array."""

    @arrow_udf("long")
    def compute_slots(shingles: pa.Array) -> pa.Array:
        words = split_words(shingles)
        hashes = words.hashes()
        starts = words.bounds[:-1]
        widths = np.diff(words.bounds)
        slots = np.zeros(len(shingles), np.int64)
        for width in np.unique(widths):
            slots[widths == width] = _filter_slots(
                ngram_hashes(hashes, width)[starts[widths == width]]
            )
        return pa.array(slots)

    slots = window_shingles.select(
        compute_slots(array_join("shingle", " ")).alias("slot")
    )
    bit = call_function(
        "shiftleft", lit(1).cast("long"), (col("slot") % 64).cast("int")
    )
    bitmasks = (
        slots.groupBy(shiftright("slot", 6).alias("place"))
        .agg(bit_or(bit).alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(1 << (FILTER_BITS - 6), "<i8")
    bitset[bitmasks["place"].to_numpy()] = bitmasks["bits"].to_numpy()
    return bitset.view(np.uint8)


def _extract_candidate_passages(
    docs: DataFrame,
    shingle_filter: np.ndarray,
    window_sizes: list[int],
    shingle_words: int,
    containment_pct: int,
) -> DataFrame:
    """Count each document's words and extract the passages with enough filter hits to contain a window."""
    filter_bc = docs.sparkSession.sparkContext.broadcast(shingle_filter)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_batch(batch["text"])
        ):
            words = split_words(rows["text"], WORDS_ONLY_TABLE)
            hashes, doc_idx = words.hashes(), words.owners()

            cumulative_hits = {}
            for width in {min(size, shingle_words) for size in window_sizes}:
                slots = _filter_slots(ngram_hashes(hashes, width))
                cumulative_hits[width] = np.append(
                    0, np.cumsum(filter_bc.value[slots >> 3] >> (slots & 7) & 1)
                )

            covered = np.zeros(len(hashes), bool)
            for size in window_sizes:
                width = min(size, shingle_words)
                n_shingles = size - width + 1
                n_hits = (
                    cumulative_hits[width][n_shingles:]
                    - cumulative_hits[width][:-n_shingles]
                )
                starts = np.flatnonzero(
                    n_hits >= math.ceil(n_shingles * containment_pct / 100)
                )
                starts = starts[doc_idx[starts] == doc_idx[starts + size - 1]]
                for offset in range(size):
                    covered[starts + offset] = True

            indices = np.flatnonzero(covered)
            offsets = np.flatnonzero(
                (np.diff(indices, prepend=-2) > 1)
                | (np.diff(doc_idx[indices], prepend=-1) > 0)
            )
            start_idx = indices[offsets]
            covered_words = words.vocabulary.take(words.codes[indices])
            tokens = pa.ListArray.from_arrays(
                np.append(offsets, len(indices)), covered_words
            )
            passages = pa.StructArray.from_arrays(
                [start_idx - words.bounds[doc_idx[start_idx]], tokens],
                ["start", "words"],
            )
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "text_hash": rows["text_hash"],
                    "n_words": np.diff(words.bounds),
                    "passages": pa.ListArray.from_arrays(
                        np.searchsorted(start_idx, words.bounds), passages
                    ),
                }
            )

    texts = docs.select(
        col("doc_id").cast("long"), xxhash64("text").alias("text_hash"), "text"
    )
    schema = "doc_id long, text_hash long, n_words long, passages array<struct<start: long, words: array<string>>>"
    return texts.mapInArrow(scan_partition, schema)
