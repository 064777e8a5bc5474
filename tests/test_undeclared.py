"""Tests for loading feeds without a declared schema. The malformed lines are synthetic."""

from datetime import date

import pytest

from reelgap.cli import main
from reelgap.plans.undeclared import load_undeclared_feeds
from reelgap.sources.lake import Lake
from reelgap.sources.schemas import NUMBERED_LINES_SCHEMA
from tests.support import assert_rows, collect_sorted_rows


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def lines(table):
    def build(**files: list[str]):
        numbered_lines = [
            (name, *line)
            for name, raw_lines in files.items()
            for line in enumerate(raw_lines, start=1)
        ]
        return table(NUMBERED_LINES_SCHEMA, *numbered_lines)

    return build


def test_infers_types_by_min_share_and_quarantines_invalid_rows_with_reason(
    lake, lines
):
    header = 'id,"show, day",price,ID,'
    valid_lines = ["1,2001-02-03,2,007,", '2,,"2.5",5" disc,', "3,2001-02-04,-0,7,"]
    feed = lines(
        a=[header, *valid_lines, "x,2001-02-30,4,7,"],
        b=[header, "1,2", '1,"open,,,', '"1"x,,,,'],
        c=["a,b"],
    )

    schema_report = load_undeclared_feeds(lake, {"takings": feed}, min_share=0.75)
    columns = [
        ("id", "bigint", 0, 1),
        ("show, day", "string", 1, 0),
        ("price", "double", 0, 0),
        ("ID", "string", 0, 0),
    ]
    expected = enumerate([*columns, ("", "string", 4, 0)], start=1)
    assert_rows(
        schema_report,
        [("takings", position, *column, 3, 4) for position, column in expected],
    )
    reasons = [("a", 5, "id is no bigint"), ("b", 2, "2 fields instead of 5")]
    rejected_df = lake["bronze/feed_takings_rejected"].read().drop("raw_line")
    assert_rows(
        rejected_df,
        [*reasons, ("b", 3, "malformed quotes"), ("b", 4, "malformed quotes")],
    )

    load_undeclared_feeds(lake, {"takings": feed}, min_share=0.6)
    loaded_df = lake["bronze/feed_takings"].read().drop("file_name", "line_no")
    assert loaded_df.columns == ["id", "show_day", "price", "ID_4", "column_5"]
    dates = date(2001, 2, 3), None, date(2001, 2, 4)
    assert_rows(
        loaded_df,
        zip([1, 2, 3], dates, [2.0, 2.5, 0.0], ["007", '5" disc', "7"], [None] * 3),
    )


def test_handles_tied_headers_header_only_files_and_missing_header(lake, lines):
    feeds = {
        "tied": lines(a=["é"], b=["z"], c=['"cut'], d=['"cut']),
        "headless": lines(a=['"', "1"]),
        "none": lines(),
    }
    assert_rows(
        load_undeclared_feeds(lake, feeds), [("tied", 1, "z", "string", 0, 0, 0, 0)]
    )
    assert collect_sorted_rows(lake["bronze/feed_headless_rejected"].read()) == [
        ("a", 2, "the feed has no header", "1")
    ]
    with pytest.raises(ValueError, match="cannot name a table"):
        load_undeclared_feeds(lake, {"../up": lines()})


def test_cli_loads_feed(spark, lake, tmp_path):
    (tmp_path / "feed.csv").write_text("day,n\n2020-01-01,3\n")
    assert (
        main(["load-feed", lake.root, "visits", str(tmp_path / "feed.csv")], spark) == 0
    )
    assert collect_sorted_rows(lake["bronze/feed_visits"].read()) == [
        ("feed.csv", 2, date(2020, 1, 1), 3)
    ]
