"""Tests for the token count transducer and its prefix scan against the tokenizers library."""

from itertools import accumulate
from operator import add

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelgap.llm.token_counts import (
    START,
    StateMap,
    TokenCountTransducer,
    compile_transducer_tables,
    count_document_tokens,
    count_tokens,
    prefix_scan,
)
from tests.support import assert_rows, collect_sorted_rows

FRAGMENT_STRATEGY = st.sampled_from(
    [
        "'",
        "s",
        "re",
        "l",
        "v",
        "e",
        " ",
        "the",
        "ing",
        "a",
        "aaaa",
        "1",
        ".",
        "é",
        "😀",
        "tion",
    ]
)


@pytest.fixture(scope="module")
def tokenizer(word_tokenizer):
    return Tokenizer.from_file(word_tokenizer)


@pytest.fixture(scope="module")
def transducer(tokenizer):
    return TokenCountTransducer(*compile_transducer_tables(tokenizer))


def count_bytes_and_tokens(tokenizer, text):
    return len((text or "").encode()), len(
        tokenizer.encode(text or "", add_special_tokens=False)
    )


@settings(max_examples=500, deadline=None)
@given(text=st.text() | st.lists(FRAGMENT_STRATEGY, max_size=25).map("".join))
def test_transducer_counts_match_tokenizer(tokenizer, transducer, text):
    assert transducer.run(START, tokenizer.normalizer.normalize_str(text) + " ") == (
        START,
        count_bytes_and_tokens(tokenizer, text)[1],
    )


@settings(max_examples=200, deadline=None)
@given(
    chunks=st.lists(
        st.lists(FRAGMENT_STRATEGY, min_size=1, max_size=4).map("".join), max_size=12
    )
)
def test_composed_state_maps_match_sequential_run(transducer, chunks):
    state_maps = [
        StateMap(**fields)
        for fields in transducer.state_maps(pa.array([" ", *chunks])).to_pylist()
    ]
    actual = [
        (prefix.exit, prefix.emitted)
        for prefix in prefix_scan(state_maps, transducer.compose)
    ]
    assert actual == [
        transducer.run(START, prefix) for prefix in accumulate([" ", *chunks])
    ]


@pytest.mark.parametrize("size", range(12))
def test_prefix_scan_preserves_operand_order(size):
    assert prefix_scan(list("abcdefghijkl"[:size]), add) == list(
        accumulate("abcdefghijkl"[:size])
    )


def test_state_size_is_bounded_for_very_long_word(transducer):
    assert len(transducer.run(START, "ab" * 5000)[0]) < 100


@pytest.mark.parametrize("chunk_chars", [3, 4096])
def test_edge_case_counts_match_tokenizer_regardless_of_chunk_size(
    documents, tokenizer, word_tokenizer, awkward_texts, chunk_chars
):
    rows = [*enumerate(awkward_texts), (None, "no id")]
    counts_df = count_tokens(documents([*rows, rows[3]]), word_tokenizer, chunk_chars)
    assert_rows(
        counts_df.drop("running_tokens"),
        [(doc_id, *count_bytes_and_tokens(tokenizer, text)) for doc_id, text in rows],
    )


def test_corpus_counts_match_tokenizer(spark, tokenizer, corpus_dir):
    rows = collect_sorted_rows(
        spark.read.parquet(f"{corpus_dir}/documents.parquet"), "doc_id", "text"
    )
    expected = [
        (doc_id, *count_bytes_and_tokens(tokenizer, text)) for doc_id, text in rows
    ]
    assert_rows(
        count_document_tokens(spark, corpus_dir),
        [(*row, row[2] > 2048) for row in expected],
    )


def test_accepts_empty_input_and_rejects_unsupported_tokenizer(
    documents, word_tokenizer, byte_tokenizer
):
    assert count_tokens(documents([]), word_tokenizer).collect() == []
    with pytest.raises(ValueError, match="end-of-word"):
        count_tokens(documents([]), byte_tokenizer)
