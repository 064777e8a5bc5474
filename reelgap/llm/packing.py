"""Pack tokenised documents into training sequences with little padding.

Documents are split into pieces that fit in a sequence. Shortest-pack-first histogram packing (Krell et al., 2021)
then builds a plan from the histogram of piece lengths alone, which has at most one entry per length regardless of
corpus size. The plan maps rank ranges within each length to sequences, and pieces are joined to it by length and rank.
"""

import heapq
import os
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    floor,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from reelgap.llm.text import slice_batch, split_words
from reelgap.sources.scratch import materialize

ID_BYTES = 4
WORD_CACHE_SIZE = 600_000
WORDS_PER_CALL = 256

PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)
SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


class PackingPattern(NamedTuple):
    """A layout shared by ``n_packs`` sequences, each holding pieces of the given ``lengths``, which sum to ``used``."""

    used: int
    lengths: tuple[int, ...]
    n_packs: int


def pack_corpus(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build the packing manifest of all documents, for sequences of 2048 tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return build_packing_manifest(
        docs, f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    )


def build_packing_manifest(
    docs: DataFrame, tokenizer_path: str, max_length: int = 2048
) -> DataFrame:
    """Return the sequence and offset of each document piece, with a checksum in place of its token ids."""
    pieces = tokenize_and_split(docs, tokenizer_path, max_length)
    piece_metadata = pieces.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(piece_metadata, max_length)


def build_packed_sequences(
    docs: DataFrame, tokenizer_path: str, max_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return the packed sequences as ``sequence_id, n_tokens, doc_ids, offsets, ids``.

    ``ids`` is padded to ``max_length``, unless the number of tokens is already a power of two.
    """
    packed = pack_pieces(
        tokenize_and_split(docs, tokenizer_path, max_length), max_length
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces"),
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded_length = (
        when(bit_count("n_tokens") == 1, col("n_tokens"))
        .otherwise(max_length)
        .cast("int")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        rpad(
            ids, padded_length * ID_BYTES, lit(pad_id.to_bytes(ID_BYTES, "little"))
        ).alias("ids"),
    )


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, max_length: int = 2048, eos_id: int = 1
) -> DataFrame:
    """Tokenise rows of ``doc_id, text``, append ``eos_id``, and split into pieces of at most ``max_length`` tokens.

    Returns ``doc_id, start, length, doc_tokens, ids``, with the ids encoded as little-endian unsigned 32-bit integers.
    A null or empty text yields only ``eos_id``. Duplicate rows each produce their own pieces, and other
    columns are ignored. ``tokenizer_path`` is a ``tokenizers`` library file and is read only on the driver.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)
    eos_bytes = eos_id.to_bytes(ID_BYTES, "little")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _CachingEncoder(broadcast_tokenizer.value)
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_batch(batch["text"])
        ):
            pieces = []
            for doc_id, ids in zip(
                rows["doc_id"].to_pylist(), encoder.encode(rows["text"])
            ):
                ids += eos_bytes
                n_tokens = len(ids) // ID_BYTES
                for start in range(0, n_tokens, max_length):
                    piece = ids[start * ID_BYTES : (start + max_length) * ID_BYTES]
                    pieces.append(
                        (doc_id, start, len(piece) // ID_BYTES, n_tokens, piece)
                    )
            yield pa.record_batch(list(zip(*pieces)), schema=PIECE_SCHEMA)

    texts = docs.select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


class _CachingEncoder:
    """Encodes texts, caching token ids per word if the tokenizer drops whitespace and uses an end-of-word suffix."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        pre_tokenizer = tokenizer.pre_tokenizer
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        probe_tokens = (
            []
            if pre_tokenizer is None
            else pre_tokenizer.pre_tokenize_str(" a. \t\r\n\v\fb, ")
        )
        self._by_word = bool(suffix) and [word for word, _ in probe_tokens] == [
            "a",
            ".",
            "b",
            ",",
        ]
        self._known: dict[str, bytes] = {}
        if self._by_word:
            vocabulary = tokenizer.get_vocab()
            self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True

    def encode(self, texts: pa.Array) -> list[bytes]:
        if not self._by_word:
            return [self._ids(text or "").tobytes() for text in texts.to_pylist()]

        if len(self._known) > WORD_CACHE_SIZE:
            self._known.clear()
        words = split_words(
            pc.replace_substring_regex(texts, r"([a-z])([.,])", r"\1 \2")
        )
        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False).tolist()
        uncached_words = [word for word in vocabulary if word not in self._known]

        # Encode alphabetic words in batches and split on end-of-word tokens, provided each word has exactly one.
        for word_batch in batched(filter(str.isalpha, uncached_words), WORDS_PER_CALL):
            ids = self._ids(" ".join(word_batch))
            end_offsets, id_bytes = (
                np.flatnonzero(self._ends_word[ids]) + 1
            ) * ID_BYTES, ids.tobytes()
            if len(end_offsets) == len(word_batch):
                self._known.update(
                    zip(
                        word_batch,
                        [
                            id_bytes[start:end]
                            for start, end in pairwise([0, *end_offsets.tolist()])
                        ],
                    )
                )
        self._known.update(
            {
                word: self._ids(word).tobytes()
                for word in uncached_words
                if word not in self._known
            }
        )

        encoded_words = pa.array(
            [self._known[word] for word in vocabulary], pa.large_binary()
        ).take(words.codes)
        words_per_text = pa.LargeListArray.from_arrays(words.bounds, encoded_words)
        return pc.binary_join(
            words_per_text, pa.scalar(b"", pa.large_binary())
        ).to_pylist()

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            "<u4",
        )


def pack_shortest_first(
    histogram: Mapping[int, int], max_length: int
) -> list[PackingPattern]:
    """Assign lengths in descending order to the shortest packs that have room, opening new packs as needed.

    Packs with the same layout are tracked as one pattern with a count. Each length splits at most one
    pattern and creates at most two, so there are at most ``3 * max_length`` patterns.
    """
    patterns: list[PackingPattern] = []
    for length, n_remaining in sorted(histogram.items(), reverse=True):
        if not 0 < length <= max_length:
            raise ValueError(
                f"A piece of length {length} does not fit a sequence of {max_length}"
            )
        while n_remaining and patterns and patterns[0].used + length <= max_length:
            shortest = heapq.heappop(patterns)
            n_assigned = min(n_remaining, shortest.n_packs)
            heapq.heappush(
                patterns,
                PackingPattern(
                    shortest.used + length, (*shortest.lengths, length), n_assigned
                ),
            )
            if n_assigned < shortest.n_packs:
                heapq.heappush(
                    patterns, shortest._replace(n_packs=shortest.n_packs - n_assigned)
                )
            n_remaining -= n_assigned
        # No existing pack has room, so fill each new pack with as many pieces of this length as fit.
        pieces_per_pack = max_length // length
        for n_pieces, n_packs in (
            (pieces_per_pack, n_remaining // pieces_per_pack),
            (n_remaining % pieces_per_pack, 1),
        ):
            if n_pieces and n_packs:
                heapq.heappush(
                    patterns,
                    PackingPattern(n_pieces * length, (length,) * n_pieces, n_packs),
                )
    return sorted(patterns, reverse=True)


def pack_pieces(pieces: DataFrame, max_length: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows of ``doc_id, start, length`` and any payload columns.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Pieces of equal length are ranked by a
    hash of their id, so the result does not depend on row order. An empty input returns no rows.
    """
    spark = pieces.sparkSession
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    histogram = dict(pieces.groupBy("length").count().collect())

    # One slot per pattern and distinct length in it: fewer than 3 * max_length * sqrt(2 * max_length) rows.
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for pattern in pack_shortest_first(histogram, max_length):
        offset = 0
        for length, per_sequence in Counter(pattern.lengths).items():
            end_rank = next_rank[length] + per_sequence * pattern.n_packs
            slots.append(
                (
                    length,
                    next_rank[length],
                    end_rank,
                    per_sequence,
                    first_sequence,
                    offset,
                )
            )
            next_rank[length] = end_rank
            offset += per_sequence * length
        first_sequence += pattern.n_packs
    slot_table = pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(SLOT_COLUMNS)).T),
        names=SLOT_COLUMNS,
    )
    plan = broadcast(spark.createDataFrame(slot_table))

    # Salt the ranking window to avoid skew: full-length pieces alone can be a third of all rows.
    n_salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salt = pmod(xxhash64("doc_id", "start"), lit(n_salts))
    salted = pieces.select(struct("*").alias("piece"), "length", salt.alias("salt"))
    n_preceding = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - col("count")
    salt_offsets = (
        salted.groupBy("length", "salt")
        .count()
        .select("length", "salt", n_preceding.alias("n_before"))
    )
    rank_in_salt = (
        row_number().over(Window.partitionBy("length", "salt").orderBy("piece")) - 1
    )
    ranked = salted.join(salt_offsets, ["length", "salt"]).withColumn(
        "rank", col("n_before") + rank_in_salt
    )

    rank = col("rank")
    assigned = ranked.join(plan, "length").filter(
        (rank >= col("first_rank")) & (rank < col("end_rank"))
    )
    rank_in_slot = rank - col("first_rank")
    return assigned.select(
        "piece.*",
        (col("first_sequence") + floor(rank_in_slot / col("per_sequence"))).alias(
            "sequence_id"
        ),
        (
            col("first_offset") + rank_in_slot % col("per_sequence") * col("length")
        ).alias("offset"),
    )
