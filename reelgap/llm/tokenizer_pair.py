"""Encode texts with both a byte-level BPE (A) and a SentencePiece model (B), and compute token byte offsets."""

import json
import re
from itertools import chain
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from reelgap.llm.sparse import sizes_to_offsets, offsets_to_segment_ids
from reelgap.llm.text import SPACE

WORD_CACHE_SIZE = 500_000
WORDS_PER_CALL = 512
PIECE_SPACE = "▁"

# Pre-tokenization pattern that a byte-level tokenizer applies before BPE merges.
BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Matches short Latin, Greek or Cyrillic words, whose character classes are stable across recent Unicode versions.
_PLAIN_WORD = re.compile(r"[\x00-\u04ff]{1,64}")

# The last two UTF-8 bytes of each non-ASCII whitespace character, packed into an integer.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(space.encode()[-2:])
    for space in map(chr, range(0x80, 0x3001))
    if space.isspace()
]


class TokenizerPair(NamedTuple):
    """Both tokenizers, their id-to-bytes lookup tables, and a faster tiktoken equivalent of A if one exists."""

    a: Tokenizer
    b: SentencePieceProcessor
    a_bytes: pa.Array
    b_bytes: pa.Array
    a_by_rank: Encoding | None

    @classmethod
    def load(cls, byte_level_path: str, sentencepiece_path: str) -> Self:
        """Load both tokenizers. The files are only needed on the driver. Multi-word tokens are not supported."""
        a = Tokenizer.from_file(byte_level_path)
        b = SentencePieceProcessor(model_file=sentencepiece_path)
        a.no_padding()
        a.no_truncation()
        pieces = b.id_to_piece(list(range(b.vocab_size())))
        if a.normalizer is not None or not (
            isinstance(a.pre_tokenizer, ByteLevel) and a.pre_tokenizer.use_regex
        ):
            raise ValueError(f"{byte_level_path} is no plain byte-level tokenizer")
        if any(PIECE_SPACE in piece.lstrip(PIECE_SPACE) for piece in pieces):
            raise ValueError(f"{sentencepiece_path} has pieces that span several words")

        # A byte-level vocabulary maps printable Latin-1 bytes to themselves and the rest, in order, to U+0100 onward.
        alphabet = sorted(map(ord, ByteLevel.alphabet()))
        unicode_to_byte = dict(
            enumerate(sorted(set(range(256)) - set(alphabet)), start=256)
        )
        tokens = [
            a.id_to_token(token_id) or ""
            for token_id in range(max(a.get_vocab().values()) + 1)
        ]
        a_bytes = [
            token.translate(unicode_to_byte).encode("latin-1", "replace")
            for token in tokens
        ]
        b_bytes = pa.array(map(_piece_bytes, pieces), pa.binary())
        return cls(
            a,
            b,
            pa.array(a_bytes, pa.binary()),
            b_bytes,
            _to_rank_encoding(a, tokens, a_bytes),
        )


def _to_rank_encoding(
    tokenizer: Tokenizer, tokens: list[str], token_bytes: list[bytes]
) -> Encoding | None:
    """Convert the tokenizer to a rank-based tiktoken encoding, which is several times faster than a merge list.

    The two are equivalent if ids follow merge order and every merged token encodes to itself; otherwise return None.
    """
    merged_tokens = [
        "".join(pair) for pair in json.loads(tokenizer.to_str())["model"]["merges"]
    ]
    n_ranks = 256 + len(merged_tokens)
    if merged_tokens != tokens[256:n_ranks] or any(
        len(tokenizer.model.tokenize(token)) > 1 for token in merged_tokens
    ):
        return None
    ranks = {token: rank for rank, token in enumerate(token_bytes[:n_ranks])}
    return Encoding(
        "byte-level",
        pat_str=BYTE_LEVEL_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def _piece_bytes(piece: str) -> bytes:
    if re.fullmatch(r"<0x[0-9A-F]{2}>", piece):
        return bytes.fromhex(piece[3:5])
    return piece.replace(PIECE_SPACE, " ").encode()


class TokenBatch(NamedTuple):
    """Concatenated token ``ids`` for a batch of texts, with per-token byte offsets and per-text token offsets."""

    ids: np.ndarray
    byte_bounds: np.ndarray
    text_bounds: np.ndarray


class PairEncoder:
    """Encodes texts within one task. Both tokenizers encode each word independently, so results are cached by word."""

    def __init__(self, pair: TokenizerPair):
        pair.a.encode_special_tokens = True
        self._pair = pair
        self._spellings = pa.concat_arrays([pair.a_bytes, pair.b_bytes])
        self._n_bytes = pc.binary_length(self._spellings).to_numpy()
        # Maps a word to its packed A ids, then its B ids offset by A's vocabulary size. Empty if either is lossy.
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[TokenBatch, TokenBatch]:
        """Return the A and B tokens of each text with a space prepended, treating special tokens as plain text.

        Null and empty texts yield no tokens, as do texts that fail to round-trip through either tokenizer.
        """
        words, word_offsets = _pretokenize(texts)
        unique_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        codes = words.indices.to_numpy()
        if len(self._known) > WORD_CACHE_SIZE:
            self._known.clear()
        uncached_words = [word for word in unique_words if word not in self._known]
        for start in range(0, len(uncached_words), WORDS_PER_CALL):
            self._learn(uncached_words[start : start + WORDS_PER_CALL])

        encoded = [self._known[word] for word in unique_words]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        ids_by_word = pa.ListArray.from_arrays(
            sizes_to_offsets(sizes), np.frombuffer(b"".join(encoded), np.int32)
        )
        text_indices = offsets_to_segment_ids(word_offsets)
        is_lossless = np.ones(len(texts), bool)
        is_lossless[text_indices[sizes[codes] == 0]] = False
        all_ids = (
            ids_by_word.take(codes[is_lossless[text_indices]]).flatten().to_numpy()
        )
        text_offsets = sizes_to_offsets(sizes[codes] * is_lossless[text_indices])[
            word_offsets
        ]

        def build_batch(indices: np.ndarray, id_offset: int) -> TokenBatch:
            ids = all_ids[indices]
            return TokenBatch(
                ids - id_offset,
                sizes_to_offsets(self._n_bytes[ids]),
                np.searchsorted(indices, text_offsets),
            )

        b_offset = len(self._pair.a_bytes)
        return build_batch(np.flatnonzero(all_ids < b_offset), 0), build_batch(
            np.flatnonzero(all_ids >= b_offset), b_offset
        )

    def _a_ids(self, word: str) -> list[int]:
        if self._pair.a_by_rank and _PLAIN_WORD.fullmatch(word):
            return self._pair.a_by_rank.encode_ordinary(word)
        return self._pair.a.encode(word, add_special_tokens=False).ids

    def _learn(self, words: list[str]) -> None:
        a_id_lists = list(map(self._a_ids, words))
        # SentencePiece adds the leading space itself.
        b_id_lists = self._pair.b.encode([word[1:] for word in words], num_threads=1)

        expected = pa.array(words, pa.string()).cast(pa.binary())
        empty_bytes = pa.scalar(b"")
        is_lossless = np.ones(len(words), bool)
        packed_ids = []
        for id_lists, id_offset in (
            (a_id_lists, 0),
            (b_id_lists, len(self._pair.a_bytes)),
        ):
            ids = np.fromiter(chain.from_iterable(id_lists), np.int32) + np.int32(
                id_offset
            )
            offsets = sizes_to_offsets(np.fromiter(map(len, id_lists), np.int64))
            decoded = pc.binary_join(
                pa.ListArray.from_arrays(offsets, self._spellings.take(ids)),
                empty_bytes,
            )
            is_lossless &= pc.equal(decoded, expected).to_numpy(zero_copy_only=False)
            packed_ids.append(_to_arrow_array(ids.tobytes(), 4 * offsets, pa.binary()))
        cache_values = pc.if_else(
            is_lossless,
            pc.binary_join_element_wise(*packed_ids, empty_bytes),
            empty_bytes,
        )
        self._known.update(zip(words, cache_values.to_numpy(zero_copy_only=False)))


def _to_arrow_array(
    data: bytes, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def _pretokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Prepend a space to each text and split it into words; return the words and per-text word offsets.

    A word starts at a space that is neither preceded by whitespace nor followed by another space.
    """
    prefixed = [
        b" " + text if text else b""
        for text in texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    ]
    joined = b"".join(prefixed)
    text_offsets = sizes_to_offsets(np.fromiter(map(len, prefixed), np.int64))
    data = np.frombuffer(joined, np.uint8)
    space_indices = 2 + np.flatnonzero(
        (data[2:-1] == SPACE) & (data[1:-2] > SPACE) & (data[3:] != SPACE)
    )
    preceding_bytes = (
        data[space_indices - 2].astype(np.int64) << 8 | data[space_indices - 1]
    )

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_indices[~np.isin(preceding_bytes, _UNICODE_SPACE_SUFFIXES)]] = (
        is_boundary[text_offsets]
    ) = True
    offsets = np.flatnonzero(is_boundary)
    return _to_arrow_array(
        joined, offsets, pa.string()
    ).dictionary_encode(), np.searchsorted(offsets, text_offsets)
