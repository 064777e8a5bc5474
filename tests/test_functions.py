"""Boundary-value tests for column expressions."""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import count, lit, unix_seconds

from reelgap.functions import bands, dates, ids, names, numeric, payload, text


@pytest.fixture
def check(table):
    """Return a helper asserting that a column function maps each key of ``cases`` to its expected value."""

    def assert_cases(column_fn, data_type: str, cases: dict) -> None:
        results = (
            table(f"value {data_type}", *cases)
            .select("value", column_fn("value"))
            .collect()
        )
        assert dict(results) == cases

    return assert_cases


def test_title_ids_are_zero_padded_but_never_truncated(check):
    cases = {
        "502": "tt0000502",
        "0000502": "tt0000502",
        "000000000502": "tt0000502",
        "12345678": "tt12345678",
    }
    check(
        ids.format_title_id,
        "string",
        cases
        | {"0": "tt0000000"}
        | dict.fromkeys(["", " 5", "5\n", "٥", "1" * 19, None]),
    )


def test_parses_dirty_catalog_ids(check):
    cases = {
        "12": 12,
        "012-x": 12,
        "https://www.catalog.example/movie/34-y": 34,
        "5x/catalog.example/movie/6": 6,
    }
    invalid = [
        "Q12",
        " 12",
        "12 ",
        "12\n",
        "9" * 19,
        f"{'9' * 19}-catalog.example/movie/1",
        "catalogXexample/movie/1",
        "",
    ]
    check(ids.parse_dirty_id, "string", cases | dict.fromkeys(invalid))


def test_parses_only_valid_iso_dates(check):
    invalid = [
        "2001",
        "2001-1-1",
        "2001-02-29",
        "2001-01-01T00:00",
        " 2001-01-01",
        "0000-01-01",
        "",
        None,
    ]
    check(
        dates.parse_iso_date,
        "string",
        {"2000-02-29": date(2000, 2, 29)} | dict.fromkeys(invalid),
    )


def test_iso_timestamp_requires_utc_offset(check):
    cases = {
        "1970-01-01T00:00:01Z": 1,
        "1970-01-01T01:00:01.5+01:00": 1,
        "1970-01-01T00:00:01": None,
    }
    check(lambda value: unix_seconds(dates.parse_iso_timestamp(value)), "string", cases)


def test_extracts_year_in_utc(check):
    check(
        dates.utc_year,
        "bigint",
        {1577836799: 2019, 1577836800: 2020, -1: 1969, 2**62: None},
    )


def test_band_boundaries(check):
    check(
        bands.vote_band,
        "int",
        {
            99: "f. <100",
            4999: "d. 1k-5k",
            5000: "c. 5k-25k",
            100000: "a. 100k+",
            None: "f. <100",
        },
    )
    check(
        bands.quartile_label,
        "double",
        {0.0: 1, 0.2499: 1, 0.25: 2, 0.5: 3, 0.75: 4, 1.0: 4},
    )
    check(
        bands.runtime_bin,
        "int",
        {
            0: None,
            1: "short",
            89: "short",
            90: "medium",
            120: "medium",
            121: "long",
            10001: None,
        },
    )
    check(bands.age_band, "int", {1: "<18", 56: "56+", 0: None, None: None})


def test_normalizes_age_certifications(check):
    cases = {
        "L": "L",
        "livre": "L",
        "e Livre": "L",
        "12 ANOS": "12",
        "E 12": "12",
        " e 10 anos ": "10",
    }
    check(
        payload.normalize_certification,
        "string",
        cases | dict.fromkeys(["PG", "15", "12anos", "E L", "112", "", None]),
    )


def test_splits_csv_lines_into_fields(check):
    cases = {
        'a,"b,""c""",': ["a", 'b,"c"', ""],
        "": [""],
        '5" disc,\\': ['5" disc', "\\"],
        'a,"b': None,
        '"a"b,c': None,
    }
    check(
        text.csv_fields, "string", cases | {'"' + '""x' * 20000 + '"': ['"x' * 20000]}
    )


def test_splits_and_deduplicates_genres(check):
    check(text.genre_entries, "string", {" A , A,,b": ["A", "A", "", "b"], None: None})
    check(text.distinct_genres, "string", {" A , A,,b": ["A", "b"], "": [], None: []})


def test_name_key_normalizes_case_accents_articles_and_punctuation(check):
    spellings = [
        "The Café & Bar!",
        "cafe and bar",
        "Café & Bar, The",
        "  CAFÉ AND BAR ",
    ]
    cases = {
        "L'Été": "ete",
        "The": "the",
        "Theory 2": "theory2",
        "Пеглак!": "пеглак",
        "?!": "",
    }
    check(names.name_key, "string", dict.fromkeys(spellings, "cafeandbar") | cases)


def test_rounding_is_half_up_on_the_exact_quotient(table):
    pairs = [
        (numerator, denominator)
        for numerator in range(-45, 210)
        for denominator in (1, 3, 16, 80, 200)
    ]
    rounded = table("top bigint, bottom bigint", *pairs).select(
        "top",
        "bottom",
        numeric.rounded_ratio("top", "bottom", 2),
        numeric.rounded_mean("top", "bottom", 3),
    )
    for numerator, denominator, ratio, mean in rounded.collect():
        assert ratio == float(
            (Decimal(numerator) / denominator).quantize(Decimal("0.01"), ROUND_HALF_UP)
        )
        assert mean == float(
            (Decimal(numerator) / 10 / denominator).quantize(
                Decimal("0.001"), ROUND_HALF_UP
            )
        )


def test_equal_means_are_identical_doubles(table):
    rows = [("few", Decimal(value)) for value in ("0.1", "0.2", "0.4")]
    ratings = table(
        "film string, rating decimal(2,1)",
        *rows,
        *[("many", value) for _, value in rows * 37],
    )
    means = ratings.groupBy("film").agg(
        numeric.exact_mean(numeric.sum_tenths("rating"), count("*"))
    )
    assert {mean for _, mean in means.collect()} == {7 / 30}


def test_undefined_statistics_return_null_instead_of_raising(table):
    stats = table("x double, y double", (1.0, 2.0), (1.0, 3.0)).agg(
        numeric.correlation("x", "y"),
        numeric.percent(lit(0), lit(0)),
        numeric.ci95_half_width(lit(None).cast("double")),
    )
    assert tuple(stats.first()) == (None, None, None)
