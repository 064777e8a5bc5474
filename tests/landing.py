"""Convert the Parquet test data to raw landing files in their download formats, without using Spark."""

import csv
import gzip
import itertools
from pathlib import Path

import pyarrow.parquet as pq


def _rows(data_dir: str, table_name: str) -> tuple[list[str], list[tuple]]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return table.column_names, [tuple(row.values()) for row in table.to_pylist()]


def _prepare_source_path(landing_dir: Path, source: str, file_name: str) -> Path:
    (landing_dir / source).mkdir(parents=True, exist_ok=True)
    return landing_dir / source / file_name


def _format_delimited(
    rows: list, separator: str, null_value: str = "", pattern: str = "{}"
) -> str:
    return "".join(
        separator.join(
            null_value if value is None else pattern.format(value) for value in row
        )
        + "\n"
        for row in rows
    )


def write_downloads(data_dir: str, landing_dir: Path) -> None:
    for source in ("imdb_basics", "imdb_ratings", "imdb_akas"):
        header, rows = _rows(data_dir, source)
        _prepare_source_path(landing_dir, source, "dump.tsv.gz").write_bytes(
            gzip.compress(_format_delimited([header, *rows], "\t", r"\N").encode())
        )
    for source in (
        "movielens_links",
        "ml32_ratings",
        "letterboxd_films",
        "letterboxd_ratings",
    ):
        header, rows = _rows(data_dir, source)
        with _prepare_source_path(landing_dir, source, "dump.csv").open(
            "w", newline="", encoding="utf-8"
        ) as file:
            csv.writer(file).writerows([header, *rows])
    for source in ("ml1_users", "ml1_ratings"):
        _prepare_source_path(landing_dir, source, "dump.dat").write_text(
            _format_delimited(_rows(data_dir, source)[1], "::"), "latin-1"
        )
    wikidata_tsv = _format_delimited(
        _rows(data_dir, "wikidata_ids")[1], "\t", pattern='"{}"'
    )
    _prepare_source_path(landing_dir, "wikidata_ids", "export.tsv").write_text(
        "?imdb\t?lb\t?tmdb\n" + wikidata_tsv, "utf-8"
    )

    for (file_name, feed), lines in itertools.groupby(
        sorted(_rows(data_dir, "landing_lines")[1]), lambda row: (row[0], row[2])
    ):
        encoding = "latin-1" if feed == "ml1_movies" else "utf-8"
        _prepare_source_path(landing_dir, feed, file_name).write_text(
            "\n".join(row[3] for row in lines), encoding
        )


def write_lookup_log(data_dir: str, landing_dir: Path) -> None:
    for file_name, lines in itertools.groupby(
        sorted(_rows(data_dir, "tmdb_log")[1]), lambda row: row[0]
    ):
        _prepare_source_path(landing_dir, "tmdb_log", file_name).write_text(
            "\n".join(row[2] for row in lines), "utf-8"
        )
