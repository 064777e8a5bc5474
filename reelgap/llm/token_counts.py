"""Count tokens with a finite-state transducer compiled from a BPE tokenizer file.

The tokenizer's split pattern and merge rules are compiled into one deterministic transducer over normalized
characters, whose transitions carry the number of tokens they emit. Texts are split into fixed-size chunks,
possibly mid-word. Each chunk is independently reduced to its *state map*: a function from the entry state
to the exit state and the number of tokens emitted. State maps compose associatively, so a prefix scan over
them gives each chunk's token offset and the total for the text.

Only tokenizers with byte-level BPE, an end-of-word suffix and the split pattern below are supported.
"""

import json
import os
import sys
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    element_at,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    replace,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from reelgap.llm.text import slice_batch

CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
SPLIT_PATTERN = "|".join(CONTRACTIONS) + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Character classes distinguished by the split pattern. A state is prefixed with the class of its current pre-token.
START = ""
LETTER = "L"
NUMBER = "N"
OTHER = "O"
SPACE = "S"
CONTRACTION = "C"

# Texts with more chunks than this have their chunks repartitioned across the cluster.
CHUNKS_PER_TASK = 16
MAX_TRANSITIONS = 1_500_000
WORD_CACHE_SIZE = 400_000
NO_MERGE = 1 << 29


def count_document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 2048-token context window."""
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    counts_df = count_tokens(
        docs_df, f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    )
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", (col("n_tokens") > 2048).alias("over_limit")
    )


def count_tokens(
    docs_df: DataFrame, tokenizer_path: str, chunk_chars: int = 4096
) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens, running_tokens`` for rows of ``doc_id, text``.

    ``n_tokens`` matches the ``tokenizers`` library with ``add_special_tokens=False``; a special token that appears
    in the text counts as one token. ``running_tokens`` is the cumulative token count at the end of each chunk.
    Null text is treated as empty. Rows are deduplicated by id and text, other columns are ignored,
    and empty input gives an empty result. ``tokenizer_path`` is only read on the driver.
    """
    spark = docs_df.sparkSession
    tokenizer = Tokenizer.from_file(tokenizer_path)
    broadcast_tables = spark.sparkContext.broadcast(
        compile_transducer_tables(tokenizer)
    )

    text = coalesce("text", lit(""))
    texts_df = docs_df.select(
        col("doc_id").cast("long"),
        xxhash64(text).alias("text_hash"),
        octet_length(text).cast("long").alias("n_bytes"),
        text.alias("text"),
    )

    # Replace special tokens with a standalone digit, which also splits the surrounding text and counts as one token.
    masked_text = col("text")
    for special_token in tokenizer.get_added_tokens_decoder().values():
        masked_text = replace(masked_text, lit(special_token.content), lit(" 0 "))
    # The leading space puts the transducer in its start state, and the trailing space flushes pending tokens.
    # Never split before a combining mark or Hangul jamo, so chunks can be normalized independently.
    chunk_pattern = rf"(?s).{{1,{chunk_chars}}}+" + r"[\p{M}\x{1160}-\x{11FF}]*+"
    chunk_array = regexp_extract_all(
        concat(lit(" "), masked_text, lit(" ")), lit(chunk_pattern), 0
    )
    chunks_df = texts_df.select(
        "doc_id",
        "text_hash",
        "n_bytes",
        posexplode(chunk_array).alias("chunk_no", "chunk"),
    )
    is_long = col("n_bytes") > CHUNKS_PER_TASK * chunk_chars
    chunks_df = chunks_df.filter(~is_long).unionByName(
        chunks_df.filter(is_long).repartition("doc_id", "chunk_no")
    )

    def compute_state_maps(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        transducer = TokenCountTransducer(*broadcast_tables.value)
        for batch in batches:
            for row_slice in slice_batch(batch["chunk"]):
                rows = batch[row_slice]
                yield rows.drop_columns("chunk").append_column(
                    "map", transducer.state_maps(rows["chunk"])
                )

    @arrow_udf("array<long>")
    def running_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compose = TokenCountTransducer(*broadcast_tables.value).compose
        for batch in batches:
            scans = (
                prefix_scan([StateMap(**fields) for fields in maps], compose)
                for maps in batch.to_pylist()
            )
            yield pa.array(
                [[prefix.emitted for prefix in scan] for scan in scans],
                pa.list_(pa.int64()),
            )

    map_schema = "struct<head: string, emitted: long, exit: string>"
    maps_df = chunks_df.mapInArrow(
        compute_state_maps,
        f"doc_id long, text_hash long, n_bytes long, chunk_no int, map {map_schema}",
    )
    sorted_maps = sort_array(collect_set(struct("chunk_no", "map")))["map"]
    grouped_df = maps_df.groupBy("doc_id", "text_hash", "n_bytes").agg(
        sorted_maps.alias("maps")
    )
    counts_df = grouped_df.select(
        "doc_id", "n_bytes", running_tokens("maps").alias("running_tokens")
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        element_at("running_tokens", -1).alias("n_tokens"),
        "running_tokens",
    )


def compile_transducer_tables(tokenizer: Tokenizer) -> tuple:
    """Build the ``TokenCountTransducer`` constructor arguments, whose size depends only on the vocabulary.

    The last element is the transition table. It starts empty, and each worker populates its own copy across tasks.
    """
    config = json.loads(tokenizer.to_str())
    model = config["model"]
    steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    suffix = model.get("end_of_word_suffix")
    if not suffix or [step.get("pattern", step["type"]) for step in steps] != [
        {"Regex": SPLIT_PATTERN},
        "ByteLevel",
    ]:
        raise ValueError(
            f"Expected byte-level BPE with an end-of-word suffix, split by {SPLIT_PATTERN}"
        )
    ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
    tokens = {token.removesuffix(suffix) for token in model["vocab"]}
    token_prefixes = {
        token[:end] for token in tokens for end in range(1, len(token) + 1)
    }
    return (
        tokenizer.normalizer,
        tokenizer.pre_tokenizer,
        ranks,
        token_prefixes,
        suffix,
        defaultdict(dict),
    )


class StateMap(NamedTuple):
    """The effect of a span of text on the transducer, for any entry state.

    Whitespace resets every state to the start state, so only the ``head`` before the first whitespace
    depends on the entry state. The rest of the span always emits ``emitted`` tokens and ends in state ``exit``.
    A span without whitespace is stored entirely in ``head``, and its ``exit`` is None.
    """

    head: str
    emitted: int
    exit: str | None


def prefix_scan(items: Sequence, compose: Callable) -> list:
    """Compute an inclusive scan with an associative operator in log depth and linear work (Ladner and Fischer, 1980)."""
    prefixes = list(items)
    if len(items) > 1:
        prefixes[1::2] = prefix_scan(
            list(map(compose, items[0::2], items[1::2])), compose
        )
        prefixes[2::2] = list(map(compose, prefixes[1::2], items[2::2]))
    return prefixes


class TokenCountTransducer:
    """A deterministic transducer from normalized characters to token counts.

    A state is a string: the character class of the current pre-token, followed by the pending bytes whose
    tokenization still depends on later input. The state space is too large to enumerate, so transitions are
    derived lazily from the merge rules and stored in a bounded cache.
    """

    def __init__(
        self,
        normalizer,
        pre_tokenizer,
        ranks: dict,
        token_prefixes: set,
        suffix: str,
        transitions: dict,
    ):
        self._normalize = normalizer.normalize_str if normalizer else str
        self._pre_tokenizer = pre_tokenizer
        self._ranks = ranks
        self._token_prefixes = token_prefixes
        self._suffix = suffix
        self._alphabet: dict[str, tuple[str, str]] = {}
        self._transitions: dict[str, dict[str, tuple[str, int]]] = transitions
        self._n_transitions = sum(map(len, transitions.values()))
        self._boundaries: dict[str, int] = {}
        self._word_counts: dict[str, int] = {}

    def run(self, state: str, characters: str) -> tuple[str, int]:
        """Consume normalized characters from ``state``; return the final state and the number of tokens emitted."""
        transitions, total = self._transitions, 0
        for character in characters:
            state, emitted = transitions[character].get(state) or self._add_transition(
                state, character
            )
            total += emitted
        return state, total

    def state_maps(self, chunks: pa.Array) -> pa.StructArray:
        """Compute each chunk's state map. Whole words begin and end in the start state, so their counts are reused."""
        fields = pc.ascii_split_whitespace(chunks)
        offsets = fields.offsets.to_numpy()
        first, last = offsets[:-1], offsets[1:] - 1
        is_interior = np.ones(len(fields.values), bool)
        is_interior[first] = is_interior[last] = False

        words = fields.values.filter(is_interior).dictionary_encode()
        unique_words = words.dictionary.to_numpy(zero_copy_only=False)
        token_counts = np.zeros(len(is_interior), np.int64)
        token_counts[is_interior] = np.fromiter(
            map(self._count_word, unique_words), np.int64
        )[words.indices.to_numpy()]
        emitted = np.add.reduceat(token_counts, first)

        heads = [
            self._normalize(head) for head in fields.values.take(first).to_pylist()
        ]
        exit_states = [None] * len(chunks)
        for chunk_idx, tail in zip(
            np.flatnonzero(last > first),
            fields.values.take(last[last > first]).to_pylist(),
        ):
            exit_states[chunk_idx], n_tail_tokens = self.run(
                START, self._normalize(tail)
            )
            emitted[chunk_idx] += n_tail_tokens
        columns = [
            pa.array(heads, pa.string()),
            emitted,
            pa.array(exit_states, pa.string()),
        ]
        return pa.StructArray.from_arrays(columns, StateMap._fields)

    def compose(self, left: StateMap, right: StateMap) -> StateMap:
        """Compose the state maps of two adjacent spans of text."""
        if left.exit is None:
            return right._replace(head=left.head + right.head)
        if right.exit is None:
            state, emitted = self.run(left.exit, right.head)
            return StateMap(left.head, left.emitted + emitted, state)
        _, emitted = self.run(left.exit, right.head + " ")
        return StateMap(left.head, left.emitted + emitted + right.emitted, right.exit)

    def _count_word(self, word: str) -> int:
        count = self._word_counts.get(word)
        if count is None:
            if len(self._word_counts) > WORD_CACHE_SIZE:
                self._word_counts.clear()
            count = self._word_counts[word] = self.run(
                START, self._normalize(word) + " "
            )[1]
        return count

    def _add_transition(self, state: str, character: str) -> tuple[str, int]:
        self._n_transitions += 1
        if self._n_transitions > MAX_TRANSITIONS:
            self._transitions.clear()
            self._boundaries.clear()
            self._n_transitions = 1
        next_state, emitted = self._derive(state, character)
        transition = self._transitions[character][state] = (
            sys.intern(next_state),
            emitted,
        )
        return transition

    def _derive(self, state: str, character: str) -> tuple[str, int]:
        """Compute one transition of the split pattern, which either extends or ends the current pre-token."""
        current_class, pending = state[:1], state[1:]
        if current_class == CONTRACTION:
            if pending + character in CONTRACTIONS:
                return START, self._close(pending + character)
            if any(
                contraction.startswith(pending + character)
                for contraction in CONTRACTIONS
            ):
                return state + character, 0
            if pending == "'":
                return self._derive(OTHER + pending, character)
            next_state, emitted = self._derive(LETTER + pending[1:], character)
            return next_state, self._close("'") + emitted

        char_class, symbols = self._alphabet.get(character) or self._classify(character)
        if char_class == current_class:
            return self._settle(char_class, pending + symbols)
        n_flushed = self._close(pending)
        if char_class in (SPACE, NUMBER):
            return START, n_flushed + self._close(symbols)
        if character == "'":
            return CONTRACTION + character, n_flushed
        next_state, emitted = self._settle(char_class, symbols)
        return next_state, n_flushed + emitted

    def _classify(self, character: str) -> tuple[str, str]:
        """Return a character's class and byte symbols, using the tokenizer's own Unicode tables."""
        split = self._pre_tokenizer.pre_tokenize_str
        if not split(character):
            entry = SPACE, ""
        elif len(split(character * 2)) == 2:
            entry = NUMBER, split(character)[0][0]
        else:
            entry = LETTER if len(split("a" + character)) == 1 else OTHER, split(
                character
            )[0][0]
        self._alphabet[character] = entry
        return entry

    def _settle(self, char_class: str, symbols: str) -> tuple[str, int]:
        """Emit the tokens of the current pre-token that later input cannot change.

        The token covering the last symbol can only start where the remaining symbols are a prefix of some token,
        and the symbols before a token boundary merge independently of those after it. Boundaries common to all
        candidate starts are therefore final. Boundary sets are represented as bitmasks.
        """
        common_boundaries = -1
        for start in range(len(symbols)):
            if symbols[start:] in self._token_prefixes:
                boundaries = self._boundaries.get(prefix := symbols[:start])
                if boundaries is None:
                    boundaries = 1
                    for token in reversed(self._merge(list(prefix))):
                        boundaries = boundaries << len(token) | 1
                    self._boundaries[prefix] = boundaries
                common_boundaries &= boundaries
                if common_boundaries == 1:
                    break
        return (
            char_class + symbols[common_boundaries.bit_length() - 1 :],
            common_boundaries.bit_count() - 1,
        )

    def _close(self, symbols: str) -> int:
        """Count the tokens in the final symbols of a pre-token."""
        return (
            len(self._merge([*symbols[:-1], symbols[-1] + self._suffix]))
            if symbols
            else 0
        )

    def _merge(self, tokens: list[str]) -> list[str]:
        """Apply BPE merges, lowest rank first, breaking ties by leftmost position."""
        get_rank = self._ranks.get
        ranks = [get_rank(pair, NO_MERGE) for pair in pairwise(tokens)]
        while ranks and (min_rank := min(ranks)) < NO_MERGE:
            idx = ranks.index(min_rank)
            tokens[idx] += tokens.pop(idx + 1)
            del ranks[idx]
            if idx:
                ranks[idx - 1] = get_rank((tokens[idx - 1], tokens[idx]), NO_MERGE)
            if idx < len(ranks):
                ranks[idx] = get_rank((tokens[idx], tokens[idx + 1]), NO_MERGE)
        return tokens
