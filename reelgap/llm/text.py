"""Split, fold and hash Arrow arrays of texts inside a task, without a Python step per word or character."""

from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 << 20
SLICE_ROWS = 4096

# A word is a run of ASCII letters, ASCII digits and characters beyond ASCII.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Byte translation tables. The first lower-cases A-Z; the second also blanks whatever is no part of a word.
LOWERCASE_TABLE = bytes(range(256)).lower()
WORDS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in LOWERCASE_TABLE
)

SPACE = ord(" ")
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def slice_batch(texts: pa.Array, n_bytes: int = SLICE_BYTES) -> list[slice]:
    """Cut a batch into runs of about ``n_bytes`` and at most ``SLICE_ROWS`` rows, to bound a task's working arrays."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + n_bytes // SLICE_ROWS
    )
    part = (np.cumsum(sizes) - sizes) // n_bytes
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    return [slice(start, end) for start, end in pairwise(cuts) if end > start]


class TokenizedTexts(NamedTuple):
    """The words of several texts: text ``i`` is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same in every task."""
        distinct = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )[self.codes]


def split_words(texts: pa.Array, translation: bytes | None = None) -> TokenizedTexts:
    """Split texts at ASCII white space, after passing their bytes through a table. Null has no words."""
    texts = texts.fill_null("")
    if translation:
        raw = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
        texts = pa.array(
            [text.translate(translation) for text in raw], pa.binary()
        ).view(pa.string())
    fields = pc.ascii_split_whitespace(texts)
    # White space at either end of a text leaves an empty field.
    filled = pc.greater(pc.binary_length(fields.values), 0)
    empty = np.flatnonzero(~filled.to_numpy(zero_copy_only=False))
    offsets = fields.offsets.to_numpy().astype(np.int64)
    words = fields.values.filter(filled).dictionary_encode()
    return TokenizedTexts(
        words.dictionary,
        words.indices.to_numpy(),
        offsets - np.searchsorted(empty, offsets),
    )


def ngram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of the ``n`` words that start at each position, wherever ``n`` words are left."""
    count = max(len(word_hashes) - n + 1, 0)
    combined = word_hashes[:count].copy()
    for offset in range(1, n):
        combined *= _GOLDEN_RATIO
        combined ^= combined >> np.uint64(29)
        combined += word_hashes[offset : offset + count]
    return combined


def fold_characters(
    texts: pa.Array, fold: Callable[[str], str]
) -> tuple[np.ndarray, np.ndarray]:
    """Map every character to one other or to none, and return the code points with the bounds of each text.

    ``fold`` is called once per distinct character. Runs of spaces shrink to one, and every text starts
    and ends with a space; a text with nothing else in it, or null, is a single space.
    """
    padded = [f" {text or ''} " for text in texts.to_numpy(zero_copy_only=False)]
    points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    bounds = np.cumsum([0, *map(len, padded)])

    table = np.zeros(points.max(initial=0) + 1, np.uint32)
    table[points] = 1
    present = np.flatnonzero(table)
    table[present] = [ord(fold(chr(point)) or "\0") for point in present]
    points = table[points]
    points, bounds = _drop_code_points(points, bounds, points == 0)

    repeated = points == SPACE
    repeated[1:] &= points[:-1] == SPACE
    repeated[bounds[:-1]] = False
    return _drop_code_points(points, bounds, repeated)


def _drop_code_points(
    points: np.ndarray, bounds: np.ndarray, dropped: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return points[~dropped], bounds - np.searchsorted(np.flatnonzero(dropped), bounds)
