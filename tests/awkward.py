"""The smallest test dataset, extended with edge-case rows for every rule.

All added rows, including the corrupt lines, are synthetic.
"""

import json
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import data_dir

BLANK_NODE = "<http://graph.example/.well-known/genid/abc>"


def make_log_line(kind, title_id, requested_id, status, response, **overrides) -> str:
    """Build one JSON line of the lookup log."""
    fields = {
        "kind": kind,
        "title_id": title_id,
        "requested_id": requested_id,
        "http_status": status,
        "attempts": 1,
    }
    return json.dumps(
        {
            **fields,
            "captured_at": "2026-09-13T08:00:00+00:00",
            "response": response,
            **overrides,
        }
    )


def make_fetch_line(title_id, tmdb_id, names=None, **payload) -> str:
    """Build a log line for a successful fetch. The response's IMDb ID is ``names`` if given, else ``title_id``."""
    return make_log_line(
        "movie",
        title_id,
        tmdb_id,
        200,
        {"external_ids": {"imdb_id": names or title_id}, **payload},
    )


def make_releases(country, *entries) -> dict:
    dates = [
        {"certification": cert, "type": release_type, "release_date": date}
        for cert, release_type, date in entries
    ]
    return {"iso_3166_1": country, "release_dates": dates}


def _make_countries(*codes) -> list[dict]:
    return [{"iso_3166_1": code, "name": None} for code in codes]


_TITLES = [
    (
        "tt0000001",
        "movie",
        '"Open quote',
        "tab\there",
        2,
        1930,
        None,
        89,
        " Drama , Drama,,Horror",
    ),
    ("tt0000002", "movie", "Line\r\nbreak", "\\N", None, 2023, None, 90, ""),
    ("tt0000003", "movie", "  ÉCLAIR 😀 ", "", 1, 1999, None, 120, "unknown"),
    ("tt0000004", "movie", "Twin", "TWIN", 0, 1999, None, 121, None),
    ("tt0000005", "movie", "twin", "back\\", 0, 1999, None, 10001, "drama"),
    ("tt0000006", "movie", None, None, 0, 1929, None, -5, ","),
    ("tt0000007", "Movie", "#hash", "null", 0, 1999, None, 0, None),
    ("tt0000008", "movie", "Nearly", "Nearly", 0, 1999, None, 100, None),
    ("tt0000009", "movie", "Late", "Late", 0, 2024, None, 100, None),
    ("tt123456780", "movie", "Long id", "Long id", 0, 1999, None, None, "Drama"),
]

_FETCH_LINES = [
    make_fetch_line(
        "tt0000001",
        11,
        vote_average=7,
        vote_count=40,
        production_countries=_make_countries("US", "US"),
    ),
    make_fetch_line(
        "tt0000001", 9, vote_average=None, vote_count=40, release_date="2001-02-30"
    ),
    make_fetch_line(
        "tt0000002",
        23,
        vote_count=0,
        release_date="0987-01-02",
        production_countries=_make_countries("", None, "us"),
    ),
    make_fetch_line(
        "tt0000002",
        22,
        names="TT0000002",
        title="",
        keywords={"keywords": [], "results": [{"name": "a|b"}]},
    ),
    make_fetch_line(
        "tt0000003",
        31,
        vote_average=None,
        vote_count=31,
        keywords={"keywords": [None], "results": [{"name": "x"}]},
    ),
    make_fetch_line(
        "tt0000004",
        41,
        release_dates={
            "results": [
                None,
                {"iso_3166_1": "BR"},
                make_releases(
                    "BR", ("\t", 3, None), ("18", None, "1990"), ("e 12 Anos\n", 1, "")
                ),
                make_releases("BR", ("14", 1, "9999")),
                make_releases("us", ("R", 3, "2000")),
            ]
        },
        credits={
            "cast": [None, {"name": ""}, *[{"name": name} for name in "abcde"]],
            "crew": [{"job": "Director"}],
        },
    ),
    make_log_line(
        "movie",
        "tt0000001",
        11,
        503,
        None,
        attempts=4,
        captured_at="2026-09-13T05:04:59.999999-03:00",
    ),
    make_log_line("movie", "tt0000005", 51, 200, {}, captured_at="2026-09-13T08:00:00"),
    make_log_line(
        "movie",
        "tt0000005",
        52,
        200,
        {"unfamiliar": None},
        captured_at="2026-09-13T08:05:00Z",
    ),
    make_log_line("movie", "tt0000005", 53, 200, [1], captured_at=None),
    make_log_line(
        "movie", "tt0000005", 54, 200, "text", captured_at="2026-13-13T08:00:00Z"
    ),
    make_log_line("movie", None, 55, 200, {"id": 55}),
    make_log_line(None, "tt0000005", None, None, None, attempts=None),
    make_log_line("movie", "tt0000005", 12.7, 200.9, {"id": 12}, attempts="2"),
    make_fetch_line("tt0000005", 63) + ',"x":1',
    "{}",
    "[]",
    "null",
    "   ",
    make_fetch_line("tt0000005", 56)[:-1],
    make_fetch_line("tt0000005", 57) + make_fetch_line("tt0000005", 58),
    make_fetch_line("tt0000005", 59)[:40] + make_fetch_line("tt0000005", 60),
]

_SEARCH_LINES = [
    make_log_line(
        "find",
        "tt0000003",
        None,
        200,
        {"movie_results": [{"id": 32}, {"id": "33"}, {"id": 3.5}, None, {"id": 31}]},
    ),
    make_log_line("find", None, None, 200, {"movie_results": [{"id": 55}, {"id": 56}]}),
    make_log_line("find", "tt0000005", None, 429, {"movie_results": [{"id": 11}]}),
]

_FEED_LINES = {
    "ml1_movies": [
        "900001::A:::B",
        "900001::::",
        '900002::"Q" é::Drama',
        "",
        " 9::x::y",
        "1" * 19 + "::x::y",
        "7::a::b::c",
    ],
    "ml32_movies": [
        "1,header,gone",
        '900001,"a ""b"", c",x\\',
        '900002,"",',
        '900003,"open,x',
        '900004,5" disc,x',
        "9,x",
    ],
    "box_office": [
        "id,date,title,revenue,theaters,distributor",
        ',2001-01-01," a,b ",,"007",',
        "x,2001-02-29,t,1,1,d",
        "x,2001-1-1,t,1,1,d",
        "x,2001-01-01,t,-1,1,d",
        'x,2001-01-01,t,1,1,"cut',
        f"x,2001-01-01,{'long ' * 5000},{'9' * 18},1,d",
        "",
        *["a,1999-12-31,TWIN,,,"] * 2,
        "b,1998-12-31,Twin,5,1,d",
        "c,2001-01-01,Twin ,5,1,d",
        *[f"{i},2001-01-01,long ID,{'9' * 18},{i},d" for i in range(10)],
    ],
}


def _make_ratings(count: int, min_rating: str) -> list[Decimal]:
    return [Decimal(min_rating) + Decimal("0.1") * (i % 3) for i in range(count)]


def _make_numbered_lines(file_name: str, lines: list[str], *feed: str) -> list[tuple]:
    return [
        (file_name, line_number, *feed, line)
        for line_number, line in enumerate(lines, start=1)
    ]


EDGE_CASE_ROWS = {
    "imdb_basics": _TITLES,
    "imdb_ratings": [
        (row[0], Decimal("10.0"), 4999 if row[2] == "Nearly" else 5000)
        for row in _TITLES
    ],
    "imdb_akas": [
        ("tt0000004", 1, "twin", "NA", None, None, None, None),
        ("tt0000004", 2, "Twin", "NA", "", None, None, 1),
        ("tt0000004", 3, "twin", "us", None, "a,\nb", None, 0),
        ("tt0000006", 1, None, None, None, None, None, None),
    ],
    "movielens_links": [
        (900001, "1", 11),
        (900002, "0000002", 22),
        (900003, "00000000004", None),
        (900004, "4", 41),
        (900005, "123456780", 7),
        (900006, " 5", 51),
        (900007, "", None),
        (900008, "5\n", 51),
    ],
    "ml32_ratings": [
        *[(1, 900001, rating, 1577836799) for rating in _make_ratings(30, "0.7")],
        *[(2, 900002, rating, 1577836800) for rating in _make_ratings(29, "4.8")],
        (1, 900004, Decimal("0.0"), -1),
    ],
    "rating_retractions": [
        (900001, "user", 2, 2019),
        (900002, "delivery", 1, 1969),
        (900003, "User", 1, None),
    ],
    "ml1_users": [
        (900001, "f", 99, None, "a::b\nçあ"),
        (900002, "", None, None, ""),
        (900003, '"F', 56, 1, " 01 "),
    ],
    "ml1_ratings": [
        (user_id, 900001, 1 + i % 5, 0)
        for user_id in (900001, 900002, 900009)
        for i in range(11)
    ],
    "letterboxd_films": [
        ("shared", 'a "b",\r\nc\\', None, ""),
        ("twin-b", "TWIN", 1999, " "),
        ("twin-a", "Twin", 1999, None),
        ("NULL", "\\N", -1, '"'),
        ("#7", "  éclair 😀 ", 1999, "\n"),
    ],
    "letterboxd_ratings": [
        *[("", "shared", rating) for rating in _make_ratings(30, "3.1")],
        *[(None, "unlisted", None)] * 31,
        ("two\nlines", "twin-b", Decimal("9.9")),
        ("a", "twin-a", None),
        ("a", "SHARED", Decimal("0.5")),
    ],
    "wikidata_ids": [
        ("tt0000001", "Shared", "11-x"),
        ("tt0000002", "shared", "https://www.catalog.example/movie/23-y"),
        ("tt0000002", "unlisted", "9" * 19),
        ("tt0000002", None, "24"),
        ("tt0000003", "unlisted", " 12"),
        (
            "tt0000004\n",
            'tab\t"quote"\\n',
            "catalog.example/movie/x/catalog.example/movie/007",
        ),
        ("tt0000005", BLANK_NODE, BLANK_NODE),
        ("?imdb", "", ""),
        (None, None, None),
    ],
    "tmdb_log": [
        *_make_numbered_lines("movie-zzz-00000.jsonl", _FETCH_LINES),
        *_make_numbered_lines(
            "find-zzz-00000.jsonl", [*_SEARCH_LINES, make_fetch_line("tt0000005", 61)]
        ),
        *_make_numbered_lines(
            "movie-000-00000.jsonl.part",
            [make_fetch_line("tt0000003", 31, vote_average=None, vote_count=32)],
        ),
        *_make_numbered_lines(
            "movie-zzz-00001.jsonl.bak", [make_fetch_line("tt0000005", 62)]
        ),
    ],
    "landing_lines": [
        row
        for feed, lines in _FEED_LINES.items()
        for row in _make_numbered_lines(f"{feed}-extra", lines, feed)
    ],
}


def write_edge_case_sources(output_dir: Path) -> None:
    for name, rows in EDGE_CASE_ROWS.items():
        base_table = pq.read_table(f"{data_dir('sf0.001')}/{name}.parquet")
        edge_cases = pa.Table.from_pylist(
            [dict(zip(base_table.column_names, row, strict=True)) for row in rows],
            base_table.schema,
        )
        pq.write_table(
            pa.concat_tables([base_table, edge_cases]), output_dir / f"{name}.parquet"
        )
