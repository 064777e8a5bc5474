"""Test cross-tokenizer alignment against a byte-level reference built from each tokenizer's full-text output."""

import hashlib
import os
import random
from collections import Counter, defaultdict
from itertools import accumulate, product
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reelgap.llm.alignment import (
    align_corpus,
    align_documents,
    count_id_pairs,
    score_links,
    build_token_links,
)
from reelgap.llm.sparse import CsrMatrix, sizes_to_offsets
from reelgap.llm.tokenizer_pair import TokenizerPair
from reelgap.sources.scratch import materialize
from tests.support import assert_rows


@pytest.fixture(scope="module")
def piece_model():
    return f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"


@pytest.fixture(scope="module")
def pair(byte_tokenizer, piece_model):
    return TokenizerPair.load(byte_tokenizer, piece_model)


@pytest.fixture(scope="module")
def align(byte_tokenizer, piece_model):
    """Return a reference aligner that maps each byte of a text to the A token and B token containing it."""
    a_tokenizer = Tokenizer.from_file(byte_tokenizer)
    b_tokenizer = SentencePieceProcessor(model_file=piece_model)
    a_tokenizer.encode_special_tokens = True

    def get_piece_bytes(token_id):
        piece = b_tokenizer.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if b_tokenizer.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def align_text(text):
        a_encoding = a_tokenizer.encode(f" {text}", add_special_tokens=False)
        b_ids = b_tokenizer.encode(text or "")
        if not text or b"".join(map(get_piece_bytes, b_ids)) != f" {text}".encode():
            return SimpleNamespace(a=[], b=[], links={}, groups=[], text="", pairs=[])
        sizes = list(map(len, a_encoding.tokens)), [
            len(get_piece_bytes(token_id)) for token_id in b_ids
        ]
        tokens_by_byte = list(
            zip(
                *[
                    [token for token, size in enumerate(side) for _ in range(size)]
                    for side in sizes
                ]
            )
        )
        boundaries = sorted(
            set(accumulate(sizes[0], initial=0)) & set(accumulate(sizes[1], initial=0))
        )
        groups = [
            [sorted(set(side)) for side in zip(*tokens_by_byte[start:end])]
            for start, end in zip(boundaries, boundaries[1:])
        ]
        ids = (a_encoding.ids, b_ids)
        links = Counter(tokens_by_byte)
        serialized_groups = [
            [
                ",".join(str(side_ids[n]) for n in side)
                for side_ids, side in zip(ids, group)
            ]
            for group in groups
        ]
        text = ";".join(map("|".join, serialized_groups))
        pairs = [(ids[0][i], b_ids[j]) for i, j in links]
        return SimpleNamespace(
            a=ids[0], b=b_ids, links=links, groups=groups, text=text, pairs=pairs
        )

    return align_text


@pytest.fixture(scope="module")
def rows(awkward_texts):
    """Synthetic rows that randomly mix whitespace, scripts and special tokens, plus a duplicate row and a null ID."""
    rng = random.Random(0)
    fragments = [
        *[" "] * 6,
        "\n",
        "\t",
        " ",
        " ",
        "\x85",
        "\x1c",
        "a",
        "the",
        "'s",
        "é",
        "Ж",
        "漢",
        "7",
        ".",
        "<s>",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(400)
    ]
    texts = [
        *awkward_texts,
        " ",
        "a ",
        "one ▁ two",
        "<0x41> <unk> </s>",
        "�",
        *random_texts,
        None,
    ]
    return [*enumerate(texts), (3, texts[3]), (None, "no id")]


def compute_expected_scores(alignments):
    counts = Counter(pair for alignment in alignments for pair in set(alignment.pairs))
    max_counts = defaultdict(int)
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    pair_rows = [
        (*pair, count, count == max_counts[pair[0]]) for pair, count in counts.items()
    ]
    scores = [
        (
            sum(counts[pair] == max_counts[pair[0]] for pair in alignment.pairs),
            sum(counts[pair] for pair in alignment.pairs),
        )
        for alignment in alignments
    ]
    return pair_rows, scores


def get_alignment_sizes(alignment):
    return (
        len(alignment.a),
        len(alignment.b),
        len(alignment.groups),
        len(alignment.links),
    )


@settings(max_examples=150, deadline=None)
@given(st.tuples(*[st.integers(0, 9)] * 3), st.integers(1, 40), st.integers(0, 99))
def test_sparse_matmul_matches_dense(shape, products_per_step, seed):
    def to_csr(dense):
        row, column = np.nonzero(dense)
        return CsrMatrix(
            sizes_to_offsets(np.count_nonzero(dense, axis=1)),
            column,
            dense[row, column],
            dense.shape[1],
        )

    left, right = (
        np.random.default_rng([seed, n]).choice([0, 0, 0, 1, -1, 5], (n, shape[2]))
        for n in shape[:2]
    )
    actual = np.zeros(shape[:2], int)
    for row, column, value in to_csr(left).times(
        to_csr(right).transpose(), products_per_step
    ):
        actual[row, column] += value
    assert (actual == left @ right.T).all()


@pytest.mark.parametrize("by_rank", [True, False], ids=["by rank", "by merges"])
def test_groups_and_counts_match_reference(documents, rows, pair, align, by_rank):
    assert pair.a_by_rank is not None
    pair = pair if by_rank else pair._replace(a_by_rank=None)
    actual = align_documents(documents(rows).withColumn("groups", lit(0)), pair).drop(
        "linked_ids"
    )
    alignments = [(doc_id, align(text)) for doc_id, text in rows]
    assert sum(not alignment.a for _, alignment in alignments) == 4
    group_link_counts = [
        sum(len(a) * len(b) for a, b in alignment.groups) for _, alignment in alignments
    ]
    assert_rows(
        actual,
        [
            (doc_id, *get_alignment_sizes(alignment), n, alignment.text)
            for (doc_id, alignment), n in zip(alignments, group_link_counts)
        ],
    )


def test_overlap_and_group_links_match_reference(documents, rows, pair, align):
    alignments = [(doc_id, align(text)) for doc_id, text in rows]
    overlap_links = [
        (doc_id, i, j, x.a[i], x.b[j], n_bytes)
        for doc_id, x in alignments
        for (i, j), n_bytes in x.links.items()
    ]
    assert_rows(build_token_links(documents(rows), pair), overlap_links)
    groups = [(doc_id, x, group) for doc_id, x in alignments[10:] for group in x.groups]
    group_links = [
        (doc_id, i, j, x.a[i], x.b[j], 1)
        for doc_id, x, group in groups
        for i, j in product(*group)
    ]
    assert_rows(
        build_token_links(documents(rows[10:]), pair, shared_group=True), group_links
    )


def test_scores_are_independent_of_broadcast_threshold(documents, rows, pair, align):
    aligned = materialize(align_documents(documents(rows), pair))
    id_pairs = materialize(count_id_pairs(aligned))
    expected_pairs, expected_scores = compute_expected_scores(
        [align(text) for _, text in rows]
    )
    assert_rows(id_pairs, expected_pairs)
    for max_broadcast in (0, len(expected_pairs) // 2, len(expected_pairs)):
        scored = score_links(aligned, id_pairs, max_broadcast).select(
            "doc_id", "n_best", "count_sum"
        )
        assert_rows(
            scored,
            [(doc_id, *score) for (doc_id, _), score in zip(rows, expected_scores)],
        )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_corpus_without_tokens(documents, pair, texts):
    aligned = align_documents(documents(texts), pair)
    expected = [(doc_id, 0, 0, 0, 0, 0, "", 0, 0) for doc_id in range(len(texts))]
    assert_rows(score_links(aligned, count_id_pairs(aligned)), expected)


def test_rejects_normalizing_tokenizer(word_tokenizer, piece_model):
    with pytest.raises(ValueError, match="no plain byte-level"):
        TokenizerPair.load(word_tokenizer, piece_model)


def test_corpus_alignment_matches_reference(spark, corpus_dir, align):
    docs = pq.read_table(f"{corpus_dir}/documents.parquet").to_pydict()
    alignments = list(map(align, docs["text"]))
    digests = [
        alignment.text and hashlib.sha256(alignment.text.encode()).hexdigest()
        for alignment in alignments
    ]
    doc_results = zip(
        docs["doc_id"], alignments, compute_expected_scores(alignments)[1], digests
    )
    expected = [
        (doc_id, *get_alignment_sizes(alignment), *score, digest)
        for doc_id, alignment, score, digest in doc_results
    ]
    assert_rows(align_corpus(spark, corpus_dir).drop("n_group_links"), expected)
