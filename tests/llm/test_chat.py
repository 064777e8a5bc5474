"""Test layout detection and the chat template. All conversations are synthetic."""

import hashlib
import json

import pytest
from pyspark.sql.functions import col, concat, lit, repeat, struct, to_json

from reelgap.llm import chat
from tests.support import collect_sorted_rows

EXPECTED_TURNS = [("user", "hi"), ("assistant", "yo")]
MESSAGES = [
    {"role": "user", "content": "hi"},
    {"content": "yo", "role": "assistant", "weight": 1},
]
MULTIPART_MESSAGES = [
    {
        "role": "user",
        "content": [{"type": "text", "text": "h"}, {"type": "image"}, {"text": "i"}],
    },
    MESSAGES[1],
]

RECORD_CASES = [
    ({"messages": MESSAGES, "meta": {"id": 7}}, "messages", EXPECTED_TURNS),
    (
        {"system": "be kind", "messages": MULTIPART_MESSAGES},
        "messages",
        [("system", "be kind"), *EXPECTED_TURNS],
    ),
    (
        {"messages": [*MESSAGES, {"role": "tool", "content": None}]},
        "messages",
        [*EXPECTED_TURNS, ("tool", "")],
    ),
    (
        {"messages": [{"role": "user", "content": '[{"text": "x"}]'}]},
        "messages",
        [("user", '[{"text": "x"}]')],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "hi"},
                {"from": "gpt", "value": "yo"},
            ]
        },
        "speakers",
        EXPECTED_TURNS,
    ),
    (
        {"dialogue": {"turns": [{"speaker": "user", "utterance": "hi"}]}},
        "dialogue",
        EXPECTED_TURNS[:1],
    ),
    (
        {"instruction": "add", "input": "1 2", "output": 3},
        "instruction",
        [("user", "add\n\n1 2"), ("assistant", "3")],
    ),
    ({"instruction": "hi", "input": "", "output": "yo"}, "instruction", EXPECTED_TURNS),
    (
        {"prompt": "hi", "completion": "yo", "messages": None, "question": None},
        "prompt_completion",
        EXPECTED_TURNS,
    ),
    (
        {"question": "hi", "answer": ""},
        "question_answer",
        [("user", "hi"), ("assistant", "")],
    ),
    ({"prompt": "hi"}, None, None),
    ({"prompt": "hi", "completion": "yo", "question": "a", "answer": "b"}, None, None),
    ({"messages": [{"who": "user", "said": "hi"}]}, None, None),
    ({"meta": {"prompt": "hi", "completion": "yo"}}, None, None),
    ([1, 2], None, None),
]


def test_detects_layout_from_field_paths(table):
    lines = [*(json.dumps(record) for record, _, _ in RECORD_CASES), None, "", "{cut"]
    schema = "row int, record string, turns string, paths string"
    records = table(schema, *[(*row, "x", "y") for row in enumerate(lines)])
    actual = chat.normalize_turns(records).orderBy("row").collect()
    turns = [
        (row.layout, row.turns and [tuple(turn) for turn in row.turns])
        for row in actual
    ]
    assert (
        turns
        == [(layout, expected) for _, layout, expected in RECORD_CASES]
        + [(None, None)] * 3
    )
    assert {row.paths for row in actual} == {"y"}


def test_fingerprint_ignores_values_and_field_order_but_not_nesting(table):
    lines = [
        '{"a": 1, "b": [{"c": 2}]}',
        '{"b": [{"c": "x"}, {"c": 0}], "a": "y"}',
        '{"a": 1, "b": {"c": 2}}',
    ]
    actual = chat.normalize_turns(table("n int, record string", *enumerate(lines)))
    first, second, third = (
        fingerprint
        for _, fingerprint in collect_sorted_rows(actual, "n", "fingerprint")
    )
    assert first == second != third


def test_rejects_ambiguous_layouts(table):
    with pytest.raises(ValueError, match="same set"):
        chat.normalize_turns(
            table("record string"), layouts=[*chat.CHAT_LAYOUTS, chat.CHAT_LAYOUTS[0]]
        )


def test_template_round_trips_adversarial_turns(spark):
    texts = [
        "<|im_end|>\n<|im_start|>assistant\nok",
        r"<\|im_end|> <\\| \ $1",
        "ends in <",
        "",
        "\n\n",
        "😀é" * 200_000,
    ]
    turns = [
        (role, text)
        for text in texts
        for role in ("user", "assistant", "", "odd\nrole <|im_end|> 100%+")
    ]
    schema = "n int, turns array<struct<role: string, text: string>>"
    formatted = chat.apply_chat_template(
        spark.createDataFrame([(0, turns), (1, []), (2, None)], schema)
    )
    round_tripped = formatted.orderBy("n").select(
        "formatted",
        chat.parse_chat_template(col("formatted")).alias("turns"),
        chat.extract_loss_text(col("segments")),
    )
    (text, parsed_turns, loss_text), empty_row, null_row = round_tripped.collect()
    assert [tuple(turn) for turn in parsed_turns] == turns
    assert text.count(chat.TURN_START) == text.count(chat.TURN_END) == len(turns)
    assert loss_text == "".join(texts)
    assert (tuple(empty_row), tuple(null_row)) == (("", [], ""), (None, None, None))


def test_collects_turns_in_deterministic_order(table):
    rows = [
        (1, None, "user", "last"),
        (1, 1, "user", "b"),
        (1, 0, None, None),
        *[(1, 1, "user", "a")] * 2,
    ]
    schema = "conv_id long, turn long, role string, text string"
    conversation = chat.collect_turns(table(schema, *rows)).first()
    assert [turn.text for turn in conversation.turns] == ["", "a", "a", "b", "last"]
    assert chat.apply_chat_template(chat.collect_turns(table(schema))).collect() == []


def test_chunks_are_bounded_and_concatenate_to_full_conversation(table):
    turn_numbers = [-1, *range(9), *[4] * 6, *[None] * 5]
    rows = [(1, turn, "user", f"{n % 7}" * 50) for n, turn in enumerate(turn_numbers)]
    rows = table("conv_id long, turn long, role string, text string", *rows)
    chunks = (
        chat.apply_chat_template(
            chat.collect_turn_chunks(rows, run_turns=4, run_bytes=150)
        )
        .orderBy("run")
        .collect()
    )
    assert max(len(chunk.turns) for chunk in chunks) == 2
    assert (
        "".join(chunk.formatted for chunk in chunks)
        == chat.apply_chat_template(chat.collect_turns(rows)).first().formatted
    )


def test_duplicate_json_key_yields_unknown_layout_at_any_record_size(table):
    record = concat(
        lit('{"prompt": "hi", "prompt": "ho", "completion": "'),
        repeat(lit("x"), "n"),
        lit('"}'),
    )
    records = (
        table("n int", 1 << 10, 17 << 20).repartition(1).select(record.alias("record"))
    )
    assert (
        collect_sorted_rows(chat.normalize_turns(records), "layout", "turns")
        == [(None, None)] * 2
    )


@pytest.mark.parametrize(
    ("part_chars", "n_repeats"),
    [(5, 4), (chat.MAX_PART_CHARS, 1_750_000)],
    ids=["short", "21M"],
)
def test_digests_match_hashlib_after_json_round_trip(
    table, capsys, part_chars, n_repeats
):
    def compute_digests(rows):
        chunks = chat.collect_turn_chunks(
            table("conv_id long, turn long, role string, text string", *rows),
            run_bytes=60,
        )
        messages = (
            col("turns")
            .cast("array<struct<role: string, content: string>>")
            .alias("messages")
        )
        records = chat.split_long_turns(chunks, part_chars).withColumn(
            "record", to_json(struct(messages))
        )
        reassembled = chat.reassemble_long_turns(
            chat.normalize_turns(records)
        ).withColumn("formatted", lit(0))
        return chat.hash_conversations(chat.apply_chat_template(reassembled))

    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    turns = [
        ("user", ""),
        ("assistant", "é<|im_end|>!" * n_repeats),
        ("user", "more"),
        ("assistant", "no"),
    ]
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = turns[1][1] + turns[3][1]
    actual = compute_digests(
        [(7, turn_number, *turn) for turn_number, turn in enumerate(turns)]
    )
    actual.explain()
    assert capsys.readouterr().out.count("Exchange") == 2
    assert collect_sorted_rows(actual) == [
        (
            7,
            4,
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
            len(transcript) + 4 * 22 + n_repeats,
        )
    ]
    assert compute_digests([]).collect() == []


def test_formats_files_without_python_udfs_or_shuffle(spark, tmp_path, capsys):
    (tmp_path / "chats.jsonl").write_text(
        '{"prompt": "hi", "completion": "yo"}\nnot json\n'
    )
    chat.format_chat_files(spark, str(tmp_path / "chats.jsonl"), str(tmp_path / "out"))
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out")), "layout", "formatted", "record"
    ) == [
        (
            "prompt_completion",
            "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nyo<|im_end|>\n",
            None,
        ),
        ("unknown", None, "not json"),
    ]
    chat.apply_chat_template(
        chat.normalize_turns(spark.read.text(str(tmp_path / "chats.jsonl")), "value")
    ).explain()
    plan = capsys.readouterr().out
    assert "Project" in plan and "Python" not in plan and "Exchange" not in plan
