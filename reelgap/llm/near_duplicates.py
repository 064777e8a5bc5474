"""Group near-duplicate documents with min-max hashing (Ji et al., 2013).

Each permutation of the shingles gives two signature values, its minimum and its maximum, so a signature
takes half the hash evaluations of plain MinHash and estimates similarity with less variance. Documents that
match on a band of the signature share an LSH bucket, and every link is verified on the full shingle sets.

A skewed bucket may hold a third of the corpus, so its candidate pairs are never enumerated:

1. Documents with identical shingle sets are deduplicated, keeping the smallest id.
2. Each document is compared with one *leader*, the most central document that it shares a bucket with. Documents
   linked to the same leader need no pairwise comparison, so a large cluster of near-duplicates takes
   linear work.
3. A document with too many shingles that occur in no other document cannot reach the similarity threshold and
   is pruned. This eliminates large groups that only share a passage.
4. The remaining candidates are compared exactly, in pairs of bounded blocks, and only spanning links are kept.
   Where that would take too many block pairs, as for templated pages, documents are compared only if they share
   one of their rarest shingles (prefix filtering; see ``set_links``). That costs three more shuffles of those
   documents and loses no links.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    first,
    greatest,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from reelgap.llm import set_links
from reelgap.llm.text import LOWERCASE_TABLE, ngram_hashes, slice_batch, split_words
from reelgap.operators.skew import skew_aware_join
from reelgap.sources.scratch import materialize

# Broadcast up to this many document ids (16 MB) to avoid shuffling the texts.
MAX_BROADCAST_IDS = 2_000_000
SHINGLES_PER_STEP = 1024
# A bucket is skewed if comparing its block pairs would need more than this many copies of shingle sets.
MAX_BUCKET_COPIES = 250_000

SHINGLE_COMPONENTS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), shingles AS (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word) OVER doc, lead(word, 2) OVER doc, lead(word, 3) OVER doc) AS shingle
    FROM placed WINDOW doc AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n_words - 3, 1)
), sets AS (
    SELECT doc_id, count(shingle) AS size FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), entries AS (
    SELECT * FROM shingles JOIN sets USING (doc_id)
), links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other FROM entries a JOIN entries b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM sets
    UNION SELECT doc_id, other FROM reachable JOIN links ON reached = one
)
SELECT doc_id, size AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(reached) AS component_id FROM reachable GROUP BY doc_id) USING (doc_id)
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingle sets have a Jaccard similarity of at least 80%."""
    return group_near_duplicates(
        spark.read.parquet(f"{data_dir}/documents.parquet"), shingle_words=4
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity_pct: int = 80,
    n_bands: int = 48,
    band_permutations: int = 3,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for each row of ``doc_id, text``.

    Words are split on ASCII whitespace, with A-Z lowercased; a text shorter than a shingle is one shingle.
    Two documents are linked if their Jaccard similarity is at least ``similarity_pct`` percent. ``component_id``
    is the smallest id in the connected component, and that document is ``kept``. With the default 48 bands of six
    values, the LSH false negative rate is one in two million at exactly 80% similarity and one in seven billion at 85%.

    Rows with a null id, a null text or no words are never linked. Rows with the same id are treated as one
    document, linked through any of its texts, and each gets an output row with that document's
    component. Other columns are ignored, and empty input gives an empty result.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    sketches = materialize(
        _compute_sketches(texts, shingle_words, n_bands, band_permutations), "sketches"
    )
    valid_sketches = sketches.filter(
        (col("n_shingles") > 0) & col("doc_id").isNotNull()
    )

    digest_groups = valid_sketches.groupBy("digest").agg(
        F.min("doc_id").alias("original"), count("*").alias("n_copies")
    )
    duplicates = skew_aware_join(
        valid_sketches.select("digest", "doc_id"),
        digest_groups.filter(col("n_copies") > 1),
        "digest",
    )
    duplicates = materialize(
        duplicates.select("doc_id", "original").distinct(), "copies"
    )

    deduplicated = valid_sketches.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), first("buckets").alias("buckets")
    )
    doc_buckets = deduplicated.select("doc_id", explode("buckets").alias("bucket"))
    # Materializing the bucket sizes makes this side of the join a plain scan, which lets Spark split a skewed bucket.
    shared_buckets = materialize(
        doc_buckets.groupBy("bucket").count().filter(col("count") > 1), "shared-buckets"
    )
    centrality = F.sum("count").over(Window.partitionBy("doc_id"))
    members = doc_buckets.join(shared_buckets, "bucket").select(
        "bucket", "doc_id", centrality.alias("centrality")
    )
    members = materialize(members, "bucket-members")

    rank_key = struct((-col("centrality")).alias("rank"), "doc_id")
    leader_candidates = skew_aware_join(
        members, members.groupBy("bucket").agg(F.min(rank_key).alias("head")), "bucket"
    )
    leaders = materialize(
        leader_candidates.groupBy("doc_id").agg(
            F.min("head")["doc_id"].alias("leader")
        ),
        "leaders",
    )
    if leaders.count() <= MAX_BROADCAST_IDS:
        leaders = broadcast(leaders)

    @arrow_udf("array<long>")
    def compute_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(
            [hashes.view(np.int64) for hashes in shingle_sets(texts, shingle_words)],
            pa.list_(pa.int64()),
        )

    doc_shingles = texts.join(leaders, "doc_id").select(
        "doc_id", "leader", compute_shingles("text").alias("shingles")
    )
    doc_shingles = materialize(doc_shingles, "shingle-sets")

    leader_shingles = doc_shingles.select(
        col("doc_id").alias("leader"), col("shingles").alias("leader_shingles")
    )
    comparisons = skew_aware_join(
        doc_shingles, leader_shingles.dropDuplicates(["leader"]), "leader"
    ).select(
        "doc_id",
        "leader",
        xxhash64("shingles").alias("set_hash"),
        size("shingles").cast("long").alias("size"),
        size("leader_shingles").alias("leader_size"),
        size(array_intersect("shingles", "leader_shingles"))
        .cast("long")
        .alias("overlap"),
    )
    is_similar = 100 * col("overlap") >= similarity_pct * (
        col("size") + col("leader_size") - col("overlap")
    )
    comparisons = comparisons.select(
        "doc_id", "set_hash", "size", "leader", is_similar.alias("led")
    ).distinct()
    comparisons = materialize(comparisons, "leader-comparisons")

    links = comparisons.filter(col("led")).select(
        "doc_id", col("leader").alias("other")
    )
    links = links.unionByName(
        _find_remaining_links(comparisons, doc_shingles, members, similarity_pct)
    )
    # An id with several distinct texts has no single canonical id, so link it to the canonical id of each text.
    text_counts = valid_sketches.groupBy("doc_id").agg(
        count_distinct("digest").alias("n_texts")
    )
    multi_text_links = duplicates.join(
        text_counts.filter(col("n_texts") > 1), "doc_id", "left_semi"
    )
    links = links.unionByName(multi_text_links.withColumnRenamed("original", "other"))
    components = set_links.label_connected_components(links).toDF("original", "root")

    canonical_ids = duplicates.groupBy("doc_id").agg(
        F.min("original").alias("original")
    )
    with_canonical = sketches.select("doc_id", "n_shingles").join(
        canonical_ids, "doc_id", "left"
    )
    grouped = with_canonical.withColumn(
        "original", coalesce("original", "doc_id")
    ).join(components, "original", "left")
    component_id = coalesce("root", "original")
    return grouped.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes."""
    for chunk in slice_batch(texts):
        words = split_words(texts[chunk], LOWERCASE_TABLE)
        hashes = words.hashes()
        shingles = ngram_hashes(hashes, shingle_words)
        for start, end in pairwise(words.bounds.tolist()):
            if end - start < shingle_words:
                yield ngram_hashes(hashes[start:end], max(end - start, 1))
            else:
                sorted_shingles = np.sort(shingles[start : end - shingle_words + 1])
                yield sorted_shingles[
                    np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
                ]


def min_max_signature(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return a set's minimum and maximum under each permutation. Each odd multiplier permutes the uint32 values."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    signature = np.empty((len(multipliers), 2), np.uint32)
    signature[:] = np.iinfo(np.uint32).max, 0
    for start in range(0, len(values), SHINGLES_PER_STEP):
        permuted = multipliers[:, None] * values[start : start + SHINGLES_PER_STEP]
        signature[:, 0] = np.minimum(signature[:, 0], permuted.min(axis=1))
        signature[:, 1] = np.maximum(signature[:, 1], permuted.max(axis=1))
    return signature


def _compute_sketches(
    texts: DataFrame, shingle_words: int, n_bands: int, band_permutations: int
) -> DataFrame:
    """Compute each document's shingle count, shingle set digest, and LSH bucket for every band."""
    rng = np.random.default_rng(0)
    multipliers = rng.integers(
        1 << 32, size=n_bands * band_permutations, dtype=np.uint32
    ) | np.uint32(1)
    band_weights = rng.integers(
        1 << 64, size=(n_bands, 2 * band_permutations), dtype=np.uint64
    ) | np.uint64(1)

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = []
            digests = []
            buckets = np.empty((batch.num_rows, n_bands), np.uint64)
            for row_idx, shingles in enumerate(
                shingle_sets(batch["text"], shingle_words)
            ):
                sizes.append(len(shingles))
                digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                bands = min_max_signature(shingles, multipliers).reshape(n_bands, -1)
                buckets[row_idx] = (bands * band_weights).sum(axis=1)
            offsets = np.arange(batch.num_rows + 1) * n_bands
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": pa.array(sizes, pa.int64()),
                    "digest": pa.array(digests, pa.binary()),
                    "buckets": pa.ListArray.from_arrays(
                        offsets, buckets.view(np.int64).ravel()
                    ),
                }
            )

    return texts.mapInArrow(
        sketch_partition,
        "doc_id long, n_shingles long, digest binary, buckets array<long>",
    )


def _find_remaining_links(
    comparisons: DataFrame,
    doc_shingles: DataFrame,
    members: DataFrame,
    similarity_pct: int,
) -> DataFrame:
    """Find links that connect all similar documents that share a bucket and are not linked to the same leader."""
    postings = doc_shingles.select(
        "doc_id", explode("shingles").alias("shingle")
    ).groupBy("shingle")
    postings = postings.agg(
        F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last")
    )
    unshared_counts = (
        postings.filter(col("doc_id") == col("last"))
        .groupBy("doc_id")
        .agg(count("*").alias("n_private"))
    )
    n_shared = col("size") - coalesce("n_private", lit(0))
    # Unshared shingles are counted per id rather than per text, so ids with several texts cannot be pruned.
    n_texts = count("*").over(Window.partitionBy("doc_id"))
    with_counts = comparisons.join(unshared_counts, "doc_id", "left").withColumn(
        "n_texts", n_texts
    )
    candidates = with_counts.filter(
        (100 * n_shared >= similarity_pct * col("size")) | (col("n_texts") > 1)
    )

    # A cell groups documents by leader and by whether they are linked to it (``led``). Cells are split into blocks.
    candidates = materialize(
        candidates.select("doc_id", "size", struct("leader", "led").alias("cell")),
        "linkable",
    )
    blocks_needed = greatest(
        F.sum("size") / set_links.BLOCK_SHINGLES, count("*") / set_links.BLOCK_DOCUMENTS
    )
    cells = materialize(
        candidates.groupBy("cell").agg(
            ceil(blocks_needed).alias("n_blocks"), count("*").alias("n")
        ),
        "cells",
    )
    block_id = xxhash64("cell", pmod(xxhash64("doc_id"), col("n_blocks")))
    blocks = candidates.join(cells, "cell").withColumns(
        {"block": block_id, "block_size": col("n") / col("n_blocks")}
    )

    bucket_blocks = members.join(blocks, "doc_id").groupBy(
        "bucket", "cell", "block_size"
    )
    bucket_blocks = materialize(
        bucket_blocks.agg(collect_set("block").alias("blocks")), "bucket-blocks"
    )
    skewed_buckets = materialize(_find_skewed_buckets(bucket_blocks), "crowded-buckets")
    tiled = blocks.join(
        _build_tiles(bucket_blocks.join(skewed_buckets, "bucket", "left_anti")), "block"
    ).select("tile", "doc_id")
    links = set_links.link_within_tiles(
        tiled.join(doc_shingles.select("doc_id", "shingles"), "doc_id").distinct(),
        similarity_pct,
    )
    if skewed_buckets.isEmpty():
        return links

    skewed_docs = candidates.join(
        skew_aware_join(members, skewed_buckets, "bucket", "left_semi"),
        "doc_id",
        "left_semi",
    )
    label = coalesce(F.max(when(col("cell.led"), col("cell.leader"))), "doc_id")
    labelled = doc_shingles.join(
        skewed_docs.groupBy("doc_id").agg(label.alias("label")), "doc_id"
    )
    return links.unionByName(set_links.find_spanning_links(labelled, similarity_pct))


def _find_skewed_buckets(bucket_blocks: DataFrame) -> DataFrame:
    """Find buckets too costly for ``_build_tiles``, which pairs each block outside the largest linked cell with all blocks."""
    n_blocks = size("blocks")
    n_unresolved = F.sum(n_blocks) - F.max(when(col("cell.led"), n_blocks).otherwise(0))
    costs = bucket_blocks.groupBy("bucket").agg(
        (n_unresolved * F.sum(n_blocks * col("block_size"))).alias("n_copies")
    )
    return costs.filter(col("n_copies") > MAX_BUCKET_COPIES).select("bucket")


def _build_tiles(bucket_blocks: DataFrame) -> DataFrame:
    """Return ``tile, block`` rows, with one tile per block pair that shares a bucket and is not linked to the same leader."""
    other_cells = bucket_blocks.select(
        "bucket", col("cell").alias("other_cell"), col("blocks").alias("other_blocks")
    )
    cell = col("cell")
    other_cell = col("other_cell")
    cell_pairs = bucket_blocks.join(other_cells, "bucket").filter(
        (cell < other_cell) | ((cell == other_cell) & ~cell["led"])
    )
    tiles = (
        cell_pairs.select(explode("blocks").alias("one"), "other_blocks")
        .select("one", explode("other_blocks").alias("other"))
        .select(array_distinct(sort_array(array("one", "other"))).alias("blocks"))
        .distinct()
    )
    return materialize(
        tiles.select(
            xxhash64("blocks").alias("tile"), explode("blocks").alias("block")
        ),
        "tiles",
    )
