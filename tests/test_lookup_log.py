"""Tests for reading, replaying and appending to the lookup log, using synthetic log lines."""

import json
import random

import pytest
from pyspark.sql.functions import col, lit

from reelgap.operators import lookups
from reelgap.sources import lookup_log, schemas
from tests.awkward import make_log_line, make_fetch_line, make_releases
from tests.support import assert_rows, collect_sorted_rows


def is_object(line: str) -> bool:
    try:
        return isinstance(json.loads(line), dict)
    except ValueError:
        return False


@pytest.mark.parametrize(
    "payload",
    [schemas.IDENTITY_PAYLOAD_SCHEMA, schemas.MOVIE_PAYLOAD_SCHEMA],
    ids=["identity", "movie"],
)
def test_parse_records_accepts_only_valid_json_objects(table, payload):
    valid_line = make_fetch_line(
        "tt1",
        1,
        title='a "}',
        genres=[{"name": None}],
        release_dates={"results": [make_releases("BR", ("L", 3, ""))]},
    )
    offsets = range(len(valid_line) + 1)
    truncated = [valid_line[:offset] for offset in offsets]
    concatenated = [valid_line[:offset] + valid_line for offset in offsets]
    missing_char = [
        valid_line[:offset] + valid_line[offset + 1 :] for offset in offsets
    ]
    lines = [
        *truncated,
        *concatenated,
        *missing_char,
        *[valid_line[offset:] for offset in offsets],
        f" {valid_line}\r",
        f"[{valid_line}]",
        "{'kind': 1}",
        "7",
        *[
            valid_line + suffix
            for suffix in (
                ',"x":1',
                ",{}",
                "]}",
                ',{"fence":1}]}',
                '],"items":[{},{}',
                " x",
            )
        ],
    ]
    lines_df = table(
        schemas.NUMBERED_LINES_SCHEMA,
        *[("movie-1.jsonl", *line) for line in enumerate(lines)],
    )
    accepted = {
        lines[row.line_no]
        for row in lookup_log.parse_records(lines_df, payload).collect()
    }
    assert accepted == set(filter(is_object, lines))


def test_non_integer_json_values_parse_as_null(table):
    values = [12, 12.7, True, "12", [12], None, 2**40]
    lines = [make_log_line("movie", "tt1", value, value, None) for value in values]
    lines_df = table(
        schemas.NUMBERED_LINES_SCHEMA,
        *[("movie-1.jsonl", *line) for line in enumerate(lines)],
    )
    records_df = lookup_log.parse_records(lines_df)
    assert_rows(
        records_df.select("requested_id", "http_status"),
        [(12, 12), *[(None, None)] * 5, (2**40, None)],
    )


def test_reader_splits_only_on_line_feed_and_skips_bom(spark, tmp_path, tiny_splits):
    first, second, third = (make_fetch_line("tt1", tmdb_id) for tmdb_id in (1, 2, 3))
    (tmp_path / "movie-1.jsonl").write_text(
        f"{first}\r\n{{\r{second[1:]}\n{third}\r{third}", "utf-8-sig"
    )
    records_df = lookup_log.parse_records(
        lookup_log.read_response_log(spark, str(tmp_path))
    )
    assert collect_sorted_rows(records_df, "line_no", "requested_id") == [
        (1, 1),
        (2, 2),
    ]


def test_completed_batches_are_ordered_before_partial_batches(
    spark, tmp_path, tiny_splits
):
    batches = {
        "movie-2.jsonl": [
            make_fetch_line("tt1", 1, title="finished"),
            "",
            make_fetch_line("tt2", 2, title="early"),
            make_fetch_line("tt2", 2, title="late"),
        ],
        "movie-1.jsonl.part": [
            make_fetch_line("tt1", 1, title="unfinished"),
            make_log_line("movie", "tt2", 2, 503, None),
            "{",
        ],
        "movie-3.txt": [make_fetch_line("tt1", 1, title="not a batch")],
    }
    for file_name, lines in batches.items():
        (tmp_path / file_name).write_text("\n".join(lines))
    lines = lookup_log.read_response_log(spark, str(tmp_path))

    records_df = lookups.get_latest_responses(lookups.flatten_movies(lines))
    assert collect_sorted_rows(records_df, "title_id", "title", "line_no") == [
        ("tt1", "unfinished", 1),
        ("tt2", "late", 4),
    ]
    states_df = lookups.get_latest_lookup_states(lines)
    assert collect_sorted_rows(states_df, "title_id", "http_status", "is_final") == [
        ("tt1", 200, True),
        ("tt2", 503, False),
    ]


def test_certification_is_selected_by_type_then_date_then_list_order(table):
    rng = random.Random(7)
    choices = (
        ["", " ", None, "L", " 12\t", "16", "18"],
        [1, 2, 3, 4, 5, 6, 7, None],
        ["", None, "1999", "2005"],
    )
    films = [
        [tuple(map(rng.choice, choices)) for _ in range(rng.randrange(6))]
        for _ in range(300)
    ]
    lines = [
        make_fetch_line(
            "tt1",
            tmdb_id,
            release_dates={
                "results": [
                    make_releases("BR", *film[:2]),
                    make_releases("BR", *film[2:]),
                ]
            },
        )
        for tmdb_id, film in enumerate(films)
    ]

    def select_certification(releases: list[tuple]) -> tuple:
        certified = [entry for entry in releases if entry[0] and entry[0].strip()]
        for release_types in ([3], [2], [4], [5], [6], [1], [7, None]):
            if candidates := [
                entry for entry in certified if entry[1] in release_types
            ]:
                certification, release_type, _ = min(
                    candidates, key=lambda entry: entry[2] or "9999"
                )
                return certification.strip(), release_type
        return None, None

    movies_df = lookups.flatten_movies(
        table(
            schemas.NUMBERED_LINES_SCHEMA,
            *[("movie-1.jsonl", *line) for line in enumerate(lines)],
        )
    )
    assert_rows(
        movies_df.select("tmdb_id", "cert_br", "cert_br_type"),
        [(n, *select_certification(film)) for n, film in enumerate(films)],
    )


def test_append_respects_batch_size_and_preserves_existing_batches(spark, tmp_path):
    responses_df = spark.range(0, 25, numPartitions=1).select(
        lit("movie").alias("kind"),
        col("id").alias("requested_id"),
        lit('{"id":\n1}').alias("response"),
    )
    lookup_log.append_response_log(responses_df, str(tmp_path), "movie", batch_size=10)
    initial_files = {
        path: path.read_text() for path in tmp_path.glob("movie-*.jsonl/part-*")
    }
    assert sorted(text.count("\n") for text in initial_files.values()) == [5, 10, 10]

    lookup_log.append_response_log(responses_df, str(tmp_path), "movie")
    assert all(path.read_text() == text for path, text in initial_files.items())
    records_df = lookup_log.parse_records(
        lookup_log.read_response_log(spark, str(tmp_path))
    )
    assert (
        records_df.filter(col("file_name").startswith("movie-"))
        .select("file_name")
        .distinct()
        .count()
        == 4
    )
    assert_rows(
        records_df.select("requested_id", "response.id"),
        [(requested_id, 1) for requested_id in range(25)] * 2,
    )


def test_missing_log_reads_as_empty(spark, tmp_path):
    assert not lookup_log.has_response_log(spark, str(tmp_path / "none"))
    assert lookup_log.read_response_log(spark, str(tmp_path / "none")).isEmpty()
