"""Streams must end at the batch answer even when a batch is replayed. The log lines are made up for the tests."""

import json
import os
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from reelgap.operators import drift, facts, lookups
from reelgap.settings import IMDB
from reelgap.sources import schemas
from reelgap.sources.lake import Lake
from reelgap.sources.lookup_log import append_response_log, read_response_log
from reelgap.streaming import inputs, refresh
from tests.awkward import make_log_line, make_fetch_line
from tests.support import assert_rows, collect_sorted_rows


@pytest.fixture
def stored(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake")).table("bronze", "streamed")


@pytest.fixture
def deliver(spark, table, tmp_path, stored, monkeypatch):
    """Stream two deliveries, crashing on the second after its upsert but before Spark records the batch as done."""

    def run(schema: str, first: list, second: list, start) -> None:
        def catch_up() -> None:
            rows = spark.readStream.schema(schema).parquet(str(tmp_path / "inbox"))
            start(rows, str(tmp_path / "checkpoint")).awaitTermination()

        def upsert_and_crash(*args, upsert=stored.upsert) -> None:
            upsert(*args)
            raise ConnectionError("executor lost")

        table(schema, *first).write.parquet(str(tmp_path / "inbox"))
        catch_up()
        table(schema, *second).write.parquet(str(tmp_path / "inbox"), mode="append")
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="executor lost"
        ):
            patch.setattr(stored, "upsert", upsert_and_crash)
            catch_up()
        catch_up()

    return run


def test_late_and_repeated_ratings_count_once_each(table, stored, deliver):
    schema = schemas.TABLES["ml32_ratings"]
    recent = 1_600_000_000
    old = 900_000_000
    first = [
        (1, 7, Decimal("4.0"), recent),
        (1, 7, Decimal("4.0"), recent),
        (1, 8, Decimal("1.0"), recent),
    ]
    second = [
        (1, 7, Decimal("4.0"), recent),
        (2, 7, Decimal("0.5"), recent),
        (2, 7, Decimal("2.5"), old),
    ]
    deliver(
        schema,
        first,
        second,
        lambda rows, checkpoint: refresh.refresh_yearly_ratings(
            rows, stored, checkpoint
        ),
    )
    assert_rows(
        stored.read(), drift.ratings_by_year(table(schema, *first, *second)).collect()
    )


def test_streamed_ratings_reach_every_title_of_a_slug_and_spare_other_platforms(
    table, stored, deliver
):
    slugs = table(
        "title_id string, slug string",
        ("tt1", "shared"),
        ("tt2", "shared"),
        ("tt3", "blank"),
        ("tt4", "unrated"),
    )
    stored.replace(
        facts.build_fact_from_means(
            table("title_id string, mean double, n int", ("tt1", 7.0, 9)),
            IMDB,
            "mean",
            "n",
        )
    )
    first = [
        ("a", "shared", Decimal("4.0")),
        ("a", "blank", None),
        ("a", "SHARED", Decimal("0.5")),
    ]
    second = [(None, "shared", Decimal("1.0")), ("b", "shared", None)]
    schema = schemas.TABLES["letterboxd_ratings"]
    deliver(
        schema,
        first,
        second,
        lambda rows, checkpoint: refresh.refresh_fact(rows, slugs, stored, checkpoint),
    )
    streamed = [
        ("tt1", "letterboxd", 2.5, 3),
        ("tt2", "letterboxd", 2.5, 3),
        ("tt3", "letterboxd", None, 1),
    ]
    assert collect_sorted_rows(
        stored.read(), "title_id", "platform", "rating", "n_votes"
    ) == [("tt1", "imdb", 7.0, 9), *streamed]


def test_log_order_beats_arrival_order(stored, deliver):
    first = [
        ("movie-1.jsonl.part", 1, make_fetch_line("tt1", 1, title="last")),
        ("movie-2.jsonl", 1, make_fetch_line("tt2", 2, title="first")),
    ]
    second = [
        ("movie-2.jsonl", 2, make_fetch_line("tt1", 1, title="first")),
        ("movie-2.jsonl", 3, make_fetch_line("tt2", 2, title="last")),
        ("movie-2.jsonl", 4, make_log_line("movie", "tt2", 2, 503, None)),
    ]
    deliver(
        schemas.NUMBERED_LINES_SCHEMA,
        first,
        second,
        lambda rows, folder: refresh.refresh_catalog_records(rows, stored, folder),
    )
    assert collect_sorted_rows(stored.read(), "title_id", "title") == [
        ("tt1", "last"),
        ("tt2", "last"),
    ]


def test_crawl_progress_waits_for_a_batch_that_is_still_growing(
    spark, tmp_path, stored
):
    def at(instant: str, kind="movie", status=200, response=None, attempts=1) -> str:
        return make_log_line(
            kind,
            "tt1",
            1,
            status,
            response,
            captured_at=f"1970-01-01T{instant}",
            attempts=attempts,
        )

    batches = [
        [
            at("00:05:00Z", response={"id": 1}),
            at("00:00:00Z", kind=None, status=404),
            at("00:00:00"),
        ],
        [
            at("01:04:59.9+01:00", kind=None, status=None, attempts=2),
            at("00:09:59Z", response={}),
            "{",
        ],
    ]
    (tmp_path / "log").mkdir()
    (tmp_path / "log" / "movie-9.jsonl.part").write_text(at("00:00:00Z"))
    for number, lines in enumerate(batches):
        (tmp_path / "log" / f"movie-{number}.jsonl").write_text("\n".join(lines))
        arriving = inputs.read_log_stream(
            spark, str(tmp_path / "log"), str(tmp_path / "checkpoint")
        )
        stream = refresh.refresh_crawl_progress(
            arriving, stored, str(tmp_path / "checkpoint")
        )
        stream.awaitTermination()
    # The two windows are all the state there is: no line of a finished batch is remembered.
    assert (
        sum(operator.numRowsTotal for operator in stream.lastProgress.stateOperators)
        == 2
    )
    assert_rows(
        stored.read(), [("movie", 300, 2, 1, 0, 1, 0), (None, 0, 2, 0, 1, 1, 1)]
    )


def test_an_abandoned_batch_is_taken_up_and_counts_once_if_it_is_finished_after_all(
    spark, tmp_path, stored
):
    progress = Lake(spark, str(tmp_path / "lake")).table("reports", "progress")
    folder = tmp_path / "log"

    def catch_up(start, table) -> None:
        lines = inputs.read_log_stream(
            spark, str(folder), str(tmp_path / start.__name__)
        )
        start(lines, table, str(tmp_path / start.__name__)).awaitTermination()

    folder.mkdir()
    (folder / "movie-2.jsonl").write_text(
        f"{make_fetch_line('tt1', 1)}\r\n{make_fetch_line('tt2', 2, title='early')}",
        "utf-8-sig",
    )
    abandoned = folder / "movie-1.jsonl.part"
    abandoned.write_text(
        make_fetch_line("tt2", 2, title="late") + "\n" + make_fetch_line("tt3", 3)[:20]
    )
    os.utime(abandoned, (1_600_000_000, 1_600_000_000))
    catch_up(refresh.refresh_catalog_records, stored)
    in_batch = lookups.get_latest_responses(
        lookups.flatten_movies(read_response_log(spark, str(folder)))
    )
    assert collect_sorted_rows(stored.read(), "title_id", "title") == [
        ("tt1", None),
        ("tt2", "late"),
    ]
    assert_rows(stored.read(), in_batch.collect())

    catch_up(refresh.refresh_crawl_progress, progress)
    assert collect_sorted_rows(progress.read(), "n_requests") == [(3,)]
    abandoned.write_text(
        make_fetch_line("tt2", 2, title="late") + "\n" + make_fetch_line("tt3", 3)
    )
    abandoned.rename(folder / "movie-1.jsonl")
    catch_up(refresh.refresh_crawl_progress, progress)
    assert collect_sorted_rows(progress.read(), "n_requests") == [(4,)]


def test_streamed_lines_are_numbered_as_in_a_batch_read_however_large_the_file(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2048",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )
    folder = tmp_path / "log"
    text = "".join(f"line {number}\r of é\r\n\n" for number in range(300))
    folder.mkdir()
    (folder / "movie-1.jsonl").write_text(text, "utf-8-sig", newline="")
    (folder / "movie-2.jsonl.part").write_bytes(text.encode() + "torn é".encode()[:-1])
    (folder / "movie-3.jsonl").write_bytes(b"")
    os.utime(folder / "movie-2.jsonl.part", (1_600_000_000, 1_600_000_000))
    lines = inputs.read_log_stream(spark, str(folder), str(tmp_path / "checkpoint"))
    writer = lines.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", str(tmp_path / "checkpoint")
    )
    writer.start(str(tmp_path / "lines")).awaitTermination()

    columns = "file_name", "line_no", "hex(raw_line)"
    in_batch = read_response_log(spark, str(folder)).selectExpr(*columns).collect()
    assert len(in_batch) == 1201
    assert_rows(
        spark.read.parquet(str(tmp_path / "lines")).selectExpr(*columns), in_batch
    )


def test_a_running_stream_picks_up_what_a_crawl_appends(spark, table, tmp_path, stored):
    def append(title: str) -> None:
        schema = "kind string, title_id string, requested_id bigint, http_status int, response string"
        append_response_log(
            table(schema, ("movie", "tt1", 1, 200, json.dumps({"title": title}))),
            folder,
            "movie",
        )

    folder = str(tmp_path / "log")
    append("first")
    lines = inputs.read_log_stream(spark, folder, str(tmp_path / "checkpoint"))
    stream = refresh.refresh_catalog_records(
        lines, stored, str(tmp_path / "checkpoint"), every="1 second"
    )
    try:
        stream.processAllAvailable()
        assert collect_sorted_rows(stored.read(), "title") == [("first",)]
        append("second")
        stream.processAllAvailable()
        assert collect_sorted_rows(stored.read(), "title") == [("second",)]
    finally:
        stream.stop()
