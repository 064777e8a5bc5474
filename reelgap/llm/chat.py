"""Normalize chat and instruction records of various layouts into canonical turns, and render them as training text.

A record's nested field paths are hashed into a schema fingerprint, which selects one of the declared layouts.
To support another source, add a ``ChatLayout``. Every step is a row-level Column expression,
so the job needs no shuffle and runs no Python on the executors.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    flatten,
    floor,
    greatest,
    is_variant_null,
    least,
    length,
    lit,
    map_entries,
    map_from_arrays,
    nvl2,
    octet_length,
    raise_error,
    regexp_replace,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    try_parse_json,
    try_variant_get,
    url_decode,
    url_encode,
    when,
    xxhash64,
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
MAX_PATH_DEPTH = 3
# Spark cannot parse JSON strings longer than 20 million characters or records larger than 128 MiB.
MAX_PART_CHARS = 8_000_000


@dataclass(frozen=True)
class TurnSpec:
    """A single turn with a fixed role. Its fields are joined by a blank line; the turn is omitted if all are missing."""

    role: str
    fields: tuple[str, ...]

    def read(self, record: Column) -> Column:
        texts = array_compact(
            array(
                *[
                    try_variant_get(record, f"$.{name}", "string")
                    for name in self.fields
                ]
            )
        )
        turn = struct(
            lit(self.role).alias("role"),
            array_join(array_remove(texts, ""), "\n\n").alias("text"),
        )
        return array_repeat(turn, least(F.size(texts), lit(1)))


@dataclass(frozen=True)
class MessageListSpec:
    """An array with one message per turn. The text may be a list of parts; a missing role or text defaults to empty."""

    path: str
    role: str
    text: str
    role_names: Mapping[str, str] = field(default_factory=dict)

    def read(self, record: Column) -> Column:
        def parse_message(message: Column) -> Column:
            role = raw_role = coalesce(
                try_variant_get(message, f"$.{self.role}", "string"), lit("")
            )
            for name, canonical in self.role_names.items():
                role = when(raw_role == name, canonical).otherwise(role)
            parts = try_variant_get(
                message, f"$.{self.text}", "array<struct<text: string>>"
            )
            plain_text = try_variant_get(message, f"$.{self.text}", "string")
            text = coalesce(array_join(parts["text"], ""), plain_text, lit(""))
            return struct(role.alias("role"), text.alias("text"))

        return transform(
            try_variant_get(record, f"$.{self.path}", "array<variant>"), parse_message
        )


@dataclass(frozen=True)
class ChatLayout:
    """A record layout: the field paths that identify it and the ordered sources of its turns."""

    name: str
    required: tuple[str, ...]
    optional: tuple[str, ...]
    sources: tuple[TurnSpec | MessageListSpec, ...]

    def path_sets(self) -> list[tuple[str, ...]]:
        optional_subsets = [
            subset
            for size in range(len(self.optional) + 1)
            for subset in combinations(self.optional, size)
        ]
        return [tuple(sorted(self.required + subset)) for subset in optional_subsets]


_SYSTEM_TURN = TurnSpec("system", ("system",))

CHAT_LAYOUTS = (
    ChatLayout(
        "messages",
        required=("messages[].role", "messages[].content"),
        optional=("system", "messages[].content[].text"),
        sources=(
            _SYSTEM_TURN,
            MessageListSpec("messages", role="role", text="content"),
        ),
    ),
    ChatLayout(
        "speakers",
        required=("conversations[].from", "conversations[].value"),
        optional=("system",),
        sources=(
            _SYSTEM_TURN,
            MessageListSpec(
                "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
            ),
        ),
    ),
    ChatLayout(
        "dialogue",
        required=("dialogue.turns[].speaker", "dialogue.turns[].utterance"),
        optional=(),
        sources=(MessageListSpec("dialogue.turns", role="speaker", text="utterance"),),
    ),
    ChatLayout(
        "instruction",
        required=("instruction", "output"),
        optional=("system", "input"),
        sources=(
            _SYSTEM_TURN,
            TurnSpec("user", ("instruction", "input")),
            TurnSpec("assistant", ("output",)),
        ),
    ),
    ChatLayout(
        "prompt_completion",
        required=("prompt", "completion"),
        optional=("system",),
        sources=(
            _SYSTEM_TURN,
            TurnSpec("user", ("prompt",)),
            TurnSpec("assistant", ("completion",)),
        ),
    ),
    ChatLayout(
        "question_answer",
        required=("question", "answer"),
        optional=("system", "context"),
        sources=(
            _SYSTEM_TURN,
            TurnSpec("user", ("context", "question")),
            TurnSpec("assistant", ("answer",)),
        ),
    ),
)


def format_chat_files(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Format a directory of JSON Lines into Parquet, partitioned by layout. Unrecognized records keep their raw line."""
    records = spark.read.text(input_path).withColumnRenamed("value", "record")
    chats = apply_chat_template(normalize_turns(records))
    chats = chats.withColumn("record", when(col("turns").isNull(), col("record"))).drop(
        "turns"
    )
    chats.fillna("unknown", "layout").write.partitionBy("layout").parquet(output_path)


def collect_turns(turns_df: DataFrame) -> DataFrame:
    """Aggregate ``conv_id, turn, role, text`` rows into ``conv_id, turns``.

    A null role or text becomes an empty string. Rows are ordered by turn (nulls last), then by role and text;
    duplicates are kept. Each conversation becomes one training text, so it must fit in a single row.
    """
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    sorted_turns = sort_array(
        collect_list(
            struct(col("turn").isNull().alias("unnumbered"), "turn", role, text)
        )
    )
    turns = transform(
        sorted_turns,
        lambda row: struct(row["role"].alias("role"), row["text"].alias("text")),
    )
    return turns_df.groupBy("conv_id").agg(turns.alias("turns"))


def collect_turn_chunks(
    turns_df: DataFrame, run_turns: int = 256, run_bytes: int = 1 << 20
) -> DataFrame:
    """Like ``collect_turns``, but split each conversation into ``conv_id, range, run, turns`` chunks sortable by ``run``.

    A chunk covers a range of ``run_turns`` turn numbers, and ends early after the turn that crosses a ``run_bytes``
    boundary. The template formats each turn independently, so the formatted chunks concatenate to the full text.
    """
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    turn_range = struct(
        col("turn").isNull().alias("unnumbered"),
        floor(col("turn") / run_turns).alias("n"),
    )
    with_range = turns_df.select(
        "conv_id", turn_range.alias("range"), "turn", role, text
    )

    turn_window = Window.partitionBy("conv_id", "range").orderBy("turn", "role", "text")
    turn_bytes = (
        octet_length("role") + octet_length("text") + len(TURN_START + TURN_END)
    )
    byte_offset = (
        F.sum(turn_bytes).over(
            turn_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - turn_bytes
    )
    sorted_turns = sort_array(collect_list(struct("turn", "role", "text")))
    turns = transform(
        sorted_turns,
        lambda row: struct(row["role"].alias("role"), row["text"].alias("text")),
    )
    return (
        with_range.withColumn("piece", floor(byte_offset / run_bytes))
        .groupBy("conv_id", "range", "piece")
        .agg(turns.alias("turns"))
        .select("conv_id", "range", struct("range", "piece").alias("run"), "turns")
    )


def split_long_turns(chunks: DataFrame, part_chars: int = MAX_PART_CHARS) -> DataFrame:
    """Split the last turn of each chunk, the only one that can be oversized, into rows numbered by ``part``.

    Part 0 holds the preceding turns and the start of the last turn. Each later part holds a single continuation turn.
    """
    last_turn = element_at("turns", -1)
    part = col("part")
    n_parts = greatest(ceil(length(last_turn["text"]) / part_chars).cast("int"), lit(1))
    partial_turn = last_turn.withField(
        "text", substring(last_turn["text"], part * part_chars + 1, part_chars)
    )
    preceding_turns = F.slice(
        "turns", 1, when(part == 0, F.size("turns") - 1).otherwise(0)
    )
    parts = chunks.withColumn("part", explode(sequence(lit(0), n_parts - 1)))
    return parts.withColumn("turns", array_append(preceding_turns, partial_turn))


def reassemble_long_turns(parts: DataFrame) -> DataFrame:
    """Invert ``split_long_turns``. The parts of a chunk are still in the same partition, so no shuffle is needed."""
    turns = coalesce(
        "turns", raise_error(lit("A part of a conversation has lost its turns"))
    )
    sorted_parts = sort_array(collect_list(struct("part", turns.alias("turns"))))[
        "turns"
    ]
    chunks = parts.groupBy("conv_id", "range", "run").agg(sorted_parts.alias("parts"))
    first_part = col("parts")[0]
    text = array_join(transform("parts", lambda part: element_at(part, -1)["text"]), "")
    merged_turns = array_append(
        F.slice(first_part, 1, F.size(first_part) - 1),
        element_at(first_part, -1).withField("text", text),
    )
    return chunks.withColumn("turns", merged_turns).drop("parts")


def normalize_turns(
    records: DataFrame,
    json_col: str = "record",
    layouts: Sequence[ChatLayout] = CHAT_LAYOUTS,
) -> DataFrame:
    """Add ``fingerprint``, ``layout`` and ``turns``, an array of ``(role, text)``, to rows containing a JSON record.

    Null fields are treated as missing. Layout detection uses only the paths declared by some layout, so ids and other
    metadata do not affect it; ``fingerprint`` covers all paths, so that unknown layouts can be distinguished.
    Null, unparseable and unmatched records of any size are kept, with null layout and turns. Use
    ``collect_turn_chunks`` and ``split_long_turns`` to split any conversation into records that Spark can parse.
    Existing columns with the output names are overwritten, and all others pass through.
    """
    layout_by_paths = {
        paths: layout.name for layout in layouts for paths in layout.path_sets()
    }
    if len(layout_by_paths) < sum(len(layout.path_sets()) for layout in layouts):
        raise ValueError("Two layouts accept the same set of field paths")
    declared_paths = lit(sorted({path for paths in layout_by_paths for path in paths}))
    fingerprints = array(
        *[xxhash64(lit("\n".join(paths))) for paths in layout_by_paths]
    )
    layout_by_fingerprint = map_from_arrays(
        fingerprints, lit(list(layout_by_paths.values()))
    )

    # Two output columns temporarily hold the parsed record and its paths, to avoid name collisions with input columns.
    record = col("turns")
    paths = col("fingerprint")
    passthrough_cols = [
        col(f"`{name}`")
        for name in records.drop("fingerprint", "layout", "turns").columns
    ]
    parsed = records.withColumn("turns", try_parse_json(json_col))
    with_layout = parsed.withColumn(
        "fingerprint", sort_array(_field_paths(array(record), MAX_PATH_DEPTH))
    ).withColumns(
        {
            "fingerprint": xxhash64(array_join(paths, "\n")),
            "layout": layout_by_fingerprint[
                xxhash64(array_join(array_intersect(paths, declared_paths), "\n"))
            ],
        }
    )
    turns = [
        when(
            col("layout") == layout.name,
            concat(*[source.read(record) for source in layout.sources]),
        )
        for layout in layouts
    ]
    return with_layout.select(
        *passthrough_cols, "fingerprint", "layout", coalesce(*turns).alias("turns")
    )


def _field_paths(variants: Column, depth: int) -> Column:
    """Return the distinct field paths in an array of variants: ``a.b`` for objects, ``a[].b`` for arrays of objects."""

    def get_fields(value: Column) -> Column:
        return map_entries(try_variant_get(value, "$", "map<string, variant>"))

    def get_paths(entry: Column) -> Column:
        if depth == 1:
            return array(entry["key"])
        items = try_variant_get(entry["value"], "$", "array<variant>")
        separator = nvl2(items, lit("[]."), lit("."))
        child_paths = _field_paths(coalesce(items, array(entry["value"])), depth - 1)
        return array_append(
            transform(child_paths, lambda path: concat(entry["key"], separator, path)),
            entry["key"],
        )

    fields = flatten(array_compact(transform(variants, get_fields)))
    non_null_fields = F.filter(
        fields,
        lambda entry: entry["value"].isNotNull() & ~is_variant_null(entry["value"]),
    )
    return array_distinct(flatten(transform(non_null_fields, get_paths)))


def escape_control_tokens(text: Column) -> Column:
    r"""Insert an extra backslash into every ``<|``, ``<\|`` and so on, so that the text contains no control tokens."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape_control_tokens(text: Column) -> Column:
    """Invert ``escape_control_tokens``."""
    return regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def apply_chat_template(
    chats: DataFrame, trained_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Add ``formatted``, the ``turns`` rendered as a single text, and ``segments``, the same text with its loss mask.

    ``segments`` is an array of ``(text, loss)`` that concatenates to ``formatted``. Only text from ``trained_roles``
    contributes to the loss, excluding turn markers. Texts are escaped and roles are percent-encoded, so neither can
    inject a turn marker. An empty ``turns`` array produces an empty string, and null produces null.
    Existing columns with the output names are overwritten.
    """

    def build_segments(turn: Column) -> Column:
        segments = [
            (concat(lit(TURN_START), url_encode(turn["role"]), lit("\n")), lit(False)),
            (escape_control_tokens(turn["text"]), turn["role"].isin(*trained_roles)),
            (lit(f"{TURN_END}\n"), lit(False)),
        ]
        return array(
            *[struct(text.alias("text"), loss.alias("loss")) for text, loss in segments]
        )

    segmented = chats.withColumn(
        "segments", flatten(transform("turns", build_segments))
    )
    return segmented.withColumn("formatted", array_join(col("segments")["text"], ""))


def parse_chat_template(formatted: Column) -> Column:
    """Parse formatted text back into an array of turns."""

    def parse_turn(block: Column) -> Column:
        role = substring_index(block, "\n", 1)
        text = block.substr(
            length(role) + 2, length(block) - length(role) - len(TURN_END) - 2
        )
        return struct(
            url_decode(role).alias("role"), unescape_control_tokens(text).alias("text")
        )

    return transform(
        array_remove(split(formatted, rf"\Q{TURN_START}\E"), ""), parse_turn
    )


def extract_loss_text(segments: Column) -> Column:
    """Unescape and concatenate, in order, the segments that contribute to the loss."""
    loss_segments = F.filter(segments, lambda segment: segment["loss"])
    return array_join(
        transform(
            loss_segments, lambda segment: unescape_control_tokens(segment["text"])
        ),
        "",
    )


def hash_conversations(formatted_chunks: DataFrame) -> DataFrame:
    """Parse formatted chunks and return each conversation's size and the SHA-256 of its turns and of its loss text.

    Each turn is serialized for hashing as role, newline, text, newline. SHA-256 cannot be computed per chunk and merged,
    so this is the only chunk-based step that requires a conversation to fit in a single row.
    """
    parsed = formatted_chunks.select(
        "conv_id",
        "run",
        parse_chat_template(col("formatted")).alias("turns"),
        extract_loss_text(col("segments")).alias("loss"),
        length("formatted").cast("long").alias("formatted_chars"),
    )
    serialized_turns = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    chunk = struct("run", array_join(serialized_turns, "").alias("listing"), "loss")
    chunks = parsed.select(
        "conv_id",
        chunk.alias("piece"),
        F.size("turns").alias("n_turns"),
        "formatted_chars",
    )
    conversations = chunks.groupBy("conv_id").agg(
        sort_array(collect_list("piece")).alias("pieces"),
        F.sum("n_turns").alias("n_turns"),
        F.sum(length("piece.loss")).alias("loss_chars"),
        F.sum("formatted_chars").alias("formatted_chars"),
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        sha2(array_join("pieces.listing", ""), 256).alias("turns_sha256"),
        "loss_chars",
        sha2(array_join("pieces.loss", ""), 256).alias("loss_sha256"),
        "formatted_chars",
    )
