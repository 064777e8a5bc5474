"""Tests for sequence packing: the plan against a chunk-by-chunk reference, and exact token id round trips."""

import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelgap.llm.packing import (
    tokenize_and_split,
    pack_corpus,
    build_packed_sequences,
    build_packing_manifest,
    pack_shortest_first,
)
from tests.support import collect_sorted_rows


def tokenize_documents(tokenizer_path, rows):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in rows
    }


def assert_valid_manifest(chunks, rows, tokenizer_path, max_length):
    """Assert that every token is in exactly one chunk and that sequences have no gaps. Return the fill ratio."""
    token_ids = tokenize_documents(tokenizer_path, rows)
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        chunk_token_ids = token_ids[chunk.doc_id][
            chunk.start : chunk.start + max_length
        ]
        assert (chunk.length, chunk.doc_tokens) == (
            len(chunk_token_ids),
            len(token_ids[chunk.doc_id]),
        )
        assert chunk.ids_crc32 == zlib.crc32(np.array(chunk_token_ids, "<u4").tobytes())
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    expected_starts = Counter(
        (doc_id, start)
        for doc_id, _ in rows
        for start in range(0, len(token_ids[doc_id]), max_length)
    )
    assert Counter((chunk.doc_id, chunk.start) for chunk in chunks) == expected_starts
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= max_length
    )
    return sum(sequence_lengths.values()) / (len(sequence_lengths) * max_length)


@given(st.lists(st.integers(1, 20), max_size=60))
def test_histogram_packing_matches_sequential_packing(lengths):
    pack_lengths = []
    for length in sorted(lengths, reverse=True):
        if pack_lengths and min(pack_lengths) + length <= 20:
            pack_lengths[pack_lengths.index(min(pack_lengths))] += length
        else:
            pack_lengths.append(length)
    patterns = pack_shortest_first(Counter(lengths), 20)
    assert sorted(
        sum(pattern.lengths) for pattern in patterns for _ in range(pattern.n_packs)
    ) == sorted(pack_lengths)
    assert sorted(
        length for pattern in patterns for length in pattern.lengths * pattern.n_packs
    ) == sorted(lengths)


def test_rejects_chunk_longer_than_max_length():
    with pytest.raises(ValueError, match="does not fit"):
        pack_shortest_first({21: 1}, 20)


def test_packs_edge_case_duplicate_and_equal_length_texts(
    documents, word_tokenizer, awkward_texts
):
    rows = list(enumerate([*awkward_texts, *["all of one length"] * 300]))
    rows += [rows[3], (None, "no id")]
    assert_valid_manifest(
        build_packing_manifest(documents(rows), word_tokenizer, 64).collect(),
        rows,
        word_tokenizer,
        64,
    )


def test_token_ids_round_trip_with_whitespace_preserving_tokenizer(
    documents, byte_tokenizer, awkward_texts
):
    actual = defaultdict(list)
    for chunk in sorted(
        tokenize_and_split(documents(awkward_texts), byte_tokenizer).collect()
    ):
        actual[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    assert actual == tokenize_documents(byte_tokenizer, enumerate(awkward_texts))


def test_sequences_preserve_token_ids_and_are_padded_unless_length_is_power_of_two(
    documents, word_tokenizer
):
    rows = list(enumerate(["a " * 14, "b " * 9, "c " * 7]))
    token_ids = tokenize_documents(word_tokenizer, rows)
    sequences = build_packed_sequences(
        documents(rows), word_tokenizer, max_length=16, pad_id=300
    ).collect()
    assert sorted((row.n_tokens, len(row.ids) // 4) for row in sequences) == [
        (8, 8),
        (10, 16),
        (15, 16),
    ]
    for row in sequences:
        packed_ids = np.frombuffer(row.ids, "<u4").tolist()
        chunks = [
            packed_ids[start:end]
            for start, end in pairwise([*row.offsets, row.n_tokens])
        ]
        assert chunks == [token_ids[doc_id] for doc_id in row.doc_ids] and set(
            packed_ids[row.n_tokens :]
        ) <= {300}


def test_empty_input_returns_no_rows(documents, word_tokenizer):
    assert build_packing_manifest(documents([]), word_tokenizer).collect() == []


def test_corpus_is_packed_with_minimal_padding(spark, corpus_dir, word_tokenizer):
    rows = collect_sorted_rows(
        spark.read.parquet(f"{corpus_dir}/documents.parquet"), "doc_id", "text"
    )
    assert (
        assert_valid_manifest(
            pack_corpus(spark, corpus_dir).collect(), rows, word_tokenizer, 2048
        )
        > 0.99
    )
