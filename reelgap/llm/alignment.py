"""Align the tokens that two tokenizers produce for the same text, as needed for cross-tokenizer distillation.

Each tokenizer defines a token-by-byte incidence matrix. The product ``A @ B.T`` has one entry per pair of overlapping
tokens, holding the number of bytes they share. Token boundaries common to both tokenizers split a text into groups,
and the product of the two token-by-group matrices links the tokens that belong to the same group.

Texts are aligned within their partitions. Only id pair counts are shuffled, after map-side aggregation.
"""

import os
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    sha2,
    shiftleft,
    shiftright,
    struct,
    when,
)

from reelgap.llm.batches import use_small_batches
from reelgap.llm.sparse import (
    CooMatrix,
    CsrMatrix,
    sizes_to_offsets,
    offsets_to_segment_ids,
)
from reelgap.llm.text import slice_batch
from reelgap.llm.tokenizer_pair import PairEncoder, TokenizerPair, TokenBatch
from reelgap.sources.scratch import materialize

SLICE_BYTES = 256 << 10
# An id pair is packed into one integer, A id above B id. The remaining high bits can hold a text's index in its slice.
ID_BITS = 24
PAIR_BITS = 2 * ID_BITS
PAIR_MASK = (1 << PAIR_BITS) - 1
MAX_PENDING_PAIRS = 1 << 20
# 34 MB, including the counts.
MAX_BROADCAST_PAIRS = 2_000_000

# Separator after an id in serialized groups: within a side, at the end of the A side, of a group and of a text.
SEPARATORS = (",", "|", ";", "")


class Alignment:
    """The A and B tokens of a batch of concatenated texts. No link or group crosses a text boundary."""

    def __init__(self, a: TokenBatch, b: TokenBatch):
        self.a, self.b = a, b

    @cached_property
    def group_bounds(self) -> tuple[np.ndarray, np.ndarray]:
        """The start offset of each group in the A tokens and in the B tokens."""
        boundary_counts = np.zeros(self.a.byte_bounds[-1] + 1, np.int8)
        boundary_counts[self.a.byte_bounds] = 1
        boundary_counts[self.b.byte_bounds] += 1
        return np.flatnonzero(boundary_counts[self.a.byte_bounds] == 2), np.flatnonzero(
            boundary_counts[self.b.byte_bounds] == 2
        )

    def overlap_links(self) -> Iterator[CooMatrix]:
        """Return the pairs of overlapping A and B tokens, weighted by the number of shared bytes."""
        return CsrMatrix.incidence(self.a.byte_bounds).times(
            CsrMatrix.incidence(self.b.byte_bounds).transpose()
        )

    def group_links(self) -> Iterator[CooMatrix]:
        """Return the pairs of A and B tokens that belong to the same group."""
        a_membership, b_membership = map(CsrMatrix.incidence, self.group_bounds)
        return a_membership.transpose().times(b_membership)

    def describe_groups(self, id_strings: pa.Array) -> pa.Array:
        """Serialize each text's groups as ``a1,a2|b1;a3|b2,b3``. ``id_strings`` holds every id with every separator."""
        a, b, (a_starts, b_starts) = self.a, self.b, self.group_bounds
        indices = np.zeros(len(a.ids) + len(b.ids), np.int32)
        indices[np.arange(len(a.ids)) + b_starts[offsets_to_segment_ids(a_starts)]] = (
            a.ids * len(SEPARATORS)
        )
        indices[
            np.arange(len(b.ids)) + a_starts[1:][offsets_to_segment_ids(b_starts)]
        ] = b.ids * len(SEPARATORS)
        indices[a_starts[1:] + b_starts[:-1] - 1] += SEPARATORS.index("|")
        indices[a_starts[1:] + b_starts[1:] - 1] += SEPARATORS.index(";")
        text_bounds = a.text_bounds + b.text_bounds
        indices[text_bounds[text_bounds > 0] - 1] += SEPARATORS.index(
            ""
        ) - SEPARATORS.index(";")
        return pc.binary_join(
            pa.ListArray.from_arrays(text_bounds, id_strings.take(indices)), ""
        )


def align_corpus(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align two tokenizers on every document and score its linked id pairs by their document frequency in the corpus."""
    model_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokenizers = TokenizerPair.load(
        f"{model_dir}/byte_bpe_50k.json", f"{model_dir}/piece_bpe_32k.model"
    )
    aligned = align_documents(
        spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizers
    )
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    aligned = materialize(
        aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned"
    )
    scored = score_links(aligned, count_id_pairs(aligned))
    return scored.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
        "n_group_links",
    )


def align_documents(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Return one row per ``doc_id, text`` row, with its token, group, overlap link and group link counts.

    ``groups`` lists the ids of every group, as in ``a1,a2|b1;a3|b2,b3``. ``linked_ids`` holds the id pair of every
    overlap link, packed as ``a << ID_BITS | b`` into little-endian 64-bit integers in ascending order.

    A text that is null or empty, or that does not round-trip byte for byte through both tokenizers, has no tokens:
    its counts are zero and the other outputs are empty. Duplicate rows and rows with a null id each get their own
    result, other columns are ignored, and empty input returns no rows. Each text is aligned in one pass, which takes
    about 100 times its size in memory.
    """
    ids = pa.array(
        np.arange(max(len(tokenizers.a_bytes), len(tokenizers.b_bytes))).repeat(
            len(SEPARATORS)
        )
    ).cast(pa.string())
    separators = pa.array(SEPARATORS * (len(ids) // len(SEPARATORS)))
    id_strings_bc = docs.sparkSession.sparkContext.broadcast(
        pc.binary_join_element_wise(ids, separators, "")
    )

    def summarize(doc_ids: pa.Array, alignment: Alignment) -> Iterator[pa.RecordBatch]:
        a, b, (a_starts, b_starts) = alignment.a, alignment.b, alignment.group_bounds
        a_keys = (
            offsets_to_segment_ids(a.text_bounds) << PAIR_BITS
            | a.ids.astype(np.int64) << ID_BITS
        )
        links = [
            a_keys[block.row] | b.ids[block.column]
            for block in alignment.overlap_links()
        ]
        links = np.sort(np.concatenate([a_keys[:0], *links]))
        link_bounds = np.searchsorted(links, np.arange(len(doc_ids) + 1) << PAIR_BITS)
        linked_ids = np.split((links & PAIR_MASK).astype("<i8"), link_bounds[1:-1])
        group_bounds = np.searchsorted(a_starts, a.text_bounds)
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "n_a": np.diff(a.text_bounds),
                "n_b": np.diff(b.text_bounds),
                "n_groups": np.diff(group_bounds),
                "n_links": np.diff(link_bounds),
                "n_group_links": np.diff(
                    sizes_to_offsets(np.diff(a_starts) * np.diff(b_starts))[
                        group_bounds
                    ]
                ),
                "groups": alignment.describe_groups(id_strings_bc.value),
                "linked_ids": [pairs.tobytes() for pairs in linked_ids],
            }
        )

    count_fields = "n_a long, n_b long, n_groups long, n_links long, n_group_links long"
    return _map_alignments(
        docs,
        tokenizers,
        summarize,
        f"doc_id long, {count_fields}, groups string, linked_ids binary",
    )


def build_token_links(
    docs: DataFrame, tokenizers: TokenizerPair, shared_group: bool = False
) -> DataFrame:
    """Return one row per link: ``doc_id, a_position, b_position, a_id, b_id, weight``, with zero-based positions.

    By default, overlapping tokens are linked and weighted by the number of shared bytes. With ``shared_group``, tokens
    in the same group are linked with weight 1; check ``n_group_links`` first to see how many rows this produces.
    Texts are handled as in ``align_documents``, and a text without tokens produces no rows.
    """

    def emit_links(doc_ids: pa.Array, alignment: Alignment) -> Iterator[pa.RecordBatch]:
        a = alignment.a
        b = alignment.b
        token_to_text = offsets_to_segment_ids(alignment.a.text_bounds)
        for row, column, weight in (
            alignment.group_links() if shared_group else alignment.overlap_links()
        ):
            text_idx = token_to_text[row]
            positions = {
                "a_position": row - a.text_bounds[text_idx],
                "b_position": column - b.text_bounds[text_idx],
            }
            ids = {"a_id": a.ids[row], "b_id": b.ids[column]}
            yield pa.record_batch(
                {"doc_id": doc_ids.take(text_idx), **positions, **ids, "weight": weight}
            )

    schema = (
        "doc_id long, a_position long, b_position long, a_id int, b_id int, weight long"
    )
    return _map_alignments(docs, tokenizers, emit_links, schema)


def _map_alignments(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    emit: Callable[[pa.Array, Alignment], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    use_small_batches(docs.sparkSession)
    tokenizers_bc = docs.sparkSession.sparkContext.broadcast(tuple(tokenizers))

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PairEncoder(TokenizerPair(*tokenizers_bc.value))
        for rows in (
            batch[span]
            for batch in batches
            for span in slice_batch(batch["text"], SLICE_BYTES)
        ):
            yield from emit(rows["doc_id"], Alignment(*encoder.encode(rows["text"])))

    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        align_partition, schema
    )


def _unpack_id_pairs(linked_ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated id pairs of a batch of documents, and each document's start offset."""
    packed = linked_ids.to_numpy(zero_copy_only=False)
    return np.frombuffer(b"".join(packed), "<i8"), sizes_to_offsets(
        np.fromiter(map(len, packed), np.int64) // 8
    )


def count_id_pairs(aligned: DataFrame) -> DataFrame:
    """Build the vocabulary mapping ``a_id, b_id, n_documents, is_best`` from aligned documents.

    ``n_documents`` is the number of rows in which the two ids are linked. ``is_best`` flags the highest count for each
    A id, including ties.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def aggregate_pending() -> pa.Table:
            totals = (
                pa.concat_tables(pending)
                .group_by("pair", use_threads=False)
                .aggregate([("n", "sum")])
            )
            return totals.select(["pair", "n_sum"]).rename_columns(["pair", "n"])

        pending = []
        for linked_ids in (
            batch["linked_ids"][span]
            for batch in batches
            for span in slice_batch(batch["linked_ids"])
        ):
            pairs, offsets = _unpack_id_pairs(linked_ids)
            is_first = (
                np.diff(
                    offsets_to_segment_ids(offsets) << PAIR_BITS | pairs, prepend=-1
                )
                > 0
            )
            pending.append(
                pa.table(
                    np.unique(pairs[is_first], return_counts=True), names=["pair", "n"]
                )
            )
            if sum(map(len, pending)) > MAX_PENDING_PAIRS:
                pending = [aggregate_pending()]
                if len(pending[0]) > MAX_PENDING_PAIRS // 2:
                    yield from pending.pop().to_batches()
        if pending:
            yield from aggregate_pending().to_batches()

    partial_counts = aligned.select("linked_ids").mapInArrow(
        count_partition, "pair long, n long"
    )
    counts = partial_counts.groupBy("pair").agg(F.sum("n").alias("n_documents"))
    a_id = shiftright("pair", ID_BITS).cast("int")
    b_id = (col("pair") % (1 << ID_BITS)).cast("int")
    counts = materialize(
        counts.select(a_id.alias("a_id"), b_id.alias("b_id"), "n_documents"), "id-pairs"
    )
    # Safe to broadcast: at most one row per token in A's vocabulary.
    max_counts = broadcast(
        counts.groupBy("a_id").agg(F.max("n_documents").alias("highest"))
    )
    is_best = col("n_documents") == col("highest")
    return counts.join(max_counts, "a_id").select(
        *counts.columns, is_best.alias("is_best")
    )


def score_links(
    aligned: DataFrame,
    id_pairs: DataFrame,
    max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """Replace ``linked_ids`` with ``n_best`` (links flagged ``is_best``) and ``count_sum`` (total count over all links).

    ``id_pairs`` is the output of ``count_id_pairs`` for these or other documents; pairs missing from it contribute zero.
    Up to ``max_broadcast_pairs`` of the most frequent pairs are broadcast for a map-side lookup. The rest go through
    a join, where they are too rare to cause skew.
    """
    spark = aligned.sparkSession
    doc_count = col("n_documents")
    pair_key = shiftleft(col("a_id").cast("long"), ID_BITS) + col("b_id")
    band = length(F.bin(doc_count)).alias("band")
    pair_stats = materialize(
        id_pairs.select(
            pair_key.alias("pair"), doc_count, col("is_best").cast("byte"), band
        ),
        "known-pairs",
    )
    band_sizes = dict(pair_stats.groupBy("band").count().collect())
    broadcast_bands = [
        band
        for band in band_sizes
        if sum(size for other, size in band_sizes.items() if other >= band)
        <= max_broadcast_pairs
    ]
    lookup = (
        pair_stats.filter(col("band").isin(broadcast_bands))
        .drop("band")
        .toArrow()
        .sort_by("pair")
    )
    # Append a sentinel entry to serve as the default for pairs missing from the lookup table.
    sentinels = (np.int64(1 << PAIR_BITS), np.int64(0), np.int8(0))
    lookup_bc = spark.sparkContext.broadcast(
        [
            np.append(lookup[i].to_numpy(), sentinel)
            for i, sentinel in enumerate(sentinels)
        ]
    )

    @arrow_udf("struct<n_best: long, count_sum: long, rare_pairs: array<long>>")
    def look_up_pairs(linked_ids: pa.Array) -> pa.Array:
        (keys, counts, is_best), results = lookup_bc.value, []
        for span in slice_batch(linked_ids):
            pairs, offsets = _unpack_id_pairs(linked_ids[span])
            indices = np.searchsorted(keys, pairs)
            misses = np.flatnonzero(keys[indices] != pairs)
            indices[misses] = -1
            sums = [
                np.diff(sizes_to_offsets(values[indices])[offsets])
                for values in (is_best, counts)
            ]
            rare_pairs = pa.ListArray.from_arrays(
                np.searchsorted(misses, offsets), pairs[misses]
            )
            results.append(
                pa.StructArray.from_arrays(
                    [*sums, rare_pairs], ["n_best", "count_sum", "rare_pairs"]
                )
            )
        return pa.concat_arrays(results)

    passthrough = struct(
        *aligned.drop("linked_ids", "n_best", "count_sum").columns
    ).alias("document")
    scored = aligned.select(
        passthrough, look_up_pairs("linked_ids").alias("found")
    ).select("document", "found.*")
    if len(broadcast_bands) == len(band_sizes):
        return scored.select("document.*", "n_best", "count_sum")

    scored = materialize(
        scored.withColumn("row", monotonically_increasing_id()), "scored-links"
    )
    joined = scored.select("row", explode("rare_pairs").alias("pair")).join(
        pair_stats, "pair"
    )
    rare_scores = joined.groupBy("row").agg(
        F.sum("is_best").alias("more_n_best"), F.sum(doc_count).alias("more_count_sum")
    )
    totals = [
        (col(name) + coalesce(f"more_{name}", lit(0))).alias(name)
        for name in ("n_best", "count_sum")
    ]
    return scored.join(rare_scores, "row", "left").select("document.*", *totals)
