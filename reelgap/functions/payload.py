"""Extract arrays and age certifications from a nested catalogue payload."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    array_position,
    array_size,
    coalesce,
    flatten,
    get,
    lit,
    regexp_extract,
    schema_of_variant,
    struct,
    transform,
    trim,
    upper,
    when,
)

from reelgap.functions import ColumnOrName, as_column
from reelgap.functions.text import empty_to_null, strip

# Release types in priority order: cinema, limited cinema, digital, physical, television, premiere.
RELEASE_TYPE_PRIORITY = (3, 2, 4, 5, 6, 1)
CINEMA_RELEASES = (2, 3)
MISSING_DATE_SENTINEL = "9999"

# Brazilian age ratings, and the accepted spellings of the all-ages rating.
ALL_AGES = "L"
MINIMUM_AGES = ("10", "12", "14", "16", "18")
AGE_CLASSES = (ALL_AGES, *MINIMUM_AGES)
ALL_AGES_SPELLINGS = ("L", "LIVRE", "E LIVRE")


def pluck_names(items: Column, field: str = "name") -> Column:
    """Extract a field's non-empty values, preserving order and duplicates. Null input returns an empty array."""
    return coalesce(F.filter(items[field], lambda name: name != ""), array())


def extract_integer_ids(hits: Column) -> Column:
    """Extract the search result ids that are JSON integers, in order. Strings such as ``"12"`` are skipped."""
    return F.filter(
        hits["id"], lambda value: schema_of_variant(value) == "BIGINT"
    ).cast("array<bigint>")


def extract_keyword_names(keywords: Column) -> Column:
    """Extract keyword names from the ``keywords`` field, falling back to ``results`` if it is null or empty."""
    primary = keywords["keywords"]
    return pluck_names(
        when(array_size(primary) > 0, primary).otherwise(keywords["results"])
    )


def extract_credits(credits: Column, max_cast: int = 5) -> dict[str, Column]:
    """Extract the first director, all directors and the names in the first ``max_cast`` cast entries."""
    directors = pluck_names(
        F.filter(credits["crew"], lambda member: member["job"] == "Director")
    )
    return {
        "director": get(directors, 0),
        "directors": directors,
        "lead_cast": pluck_names(F.slice(credits["cast"], 1, max_cast)),
    }


def pick_certification(countries: Column, country: str) -> Column:
    """Return a country's highest-priority certified release, as a struct with ``certification`` and ``type``.

    Releases are ranked by release type priority, then earliest date, then array position.
    """
    country_entries = F.filter(countries, lambda entry: entry["iso_3166_1"] == country)
    releases = flatten(array_compact(country_entries["release_dates"]))
    reversed_priority = lit(list(reversed(RELEASE_TYPE_PRIORITY)))

    def build_sort_key(release: Column, position: Column) -> Column:
        return struct(
            (
                -coalesce(array_position(reversed_priority, release["type"]), lit(0))
            ).alias("preference"),
            coalesce(
                empty_to_null(release["release_date"]), lit(MISSING_DATE_SENTINEL)
            ).alias("released"),
            position.alias("position"),
            strip(release["certification"]).alias("certification"),
            release["type"].alias("type"),
        )

    return array_min(
        F.filter(
            transform(releases, build_sort_key),
            lambda release: release["certification"] != "",
        )
    )


def normalize_certification(text: ColumnOrName) -> Column:
    """Map free text such as ``Livre`` or ``e 12 anos`` to a Brazilian age rating, or null if unrecognized."""
    label = upper(trim(text))
    age = regexp_extract(label, rf"^(?:E )?({'|'.join(MINIMUM_AGES)})(?: ANOS)?\z", 1)
    return when(label.isin(*ALL_AGES_SPELLINGS), ALL_AGES).otherwise(empty_to_null(age))


def is_cinema_release(release_type: ColumnOrName) -> Column:
    return as_column(release_type).isin(*CINEMA_RELEASES)
