"""Bin numeric values and map codes to the strata that reports group by."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, create_map, lit, try_element_at, when

from reelgap.functions import ColumnOrName, as_column

# Band labels keyed by inclusive lower bound. The letter prefixes make the labels sort in order.
VOTE_BANDS = {
    100_000: "a. 100k+",
    25_000: "b. 25k-100k",
    5_000: "c. 5k-25k",
    1_000: "d. 1k-5k",
    100: "e. 100-1k",
}
LOWEST_VOTE_BAND = "f. <100"
VOLUME_BANDS = {1_000: "a. 1000+", 100: "b. 100-1000", 30: "c. 30-100", 10: "d. 10-30"}
LOWEST_VOLUME_BAND = "e. <10"

# Age band labels keyed by the rater panel's age codes.
AGE_BANDS = {
    1: "<18",
    18: "18-24",
    25: "25-34",
    35: "35-44",
    45: "45-49",
    50: "50-55",
    56: "56+",
}

# Runtime bin edges in minutes. Each bin excludes its lower edge and includes its upper edge.
RUNTIME_EDGES = (0, 89, 120, 10_000)
RUNTIME_BINS = ("short", "medium", "long")

TOP_VOTE_QUARTILE = 4


def threshold_band(
    value: ColumnOrName, labels: Mapping[float, str | int], default: str | int
) -> Column:
    """Return the label of the highest threshold the value meets, or ``default`` if it meets none or is null."""
    value = as_column(value)
    cases = [
        when(value >= threshold, labels[threshold])
        for threshold in sorted(labels, reverse=True)
    ]
    return coalesce(*cases, lit(default))


def interval_bin(
    value: ColumnOrName, edges: Sequence[float], labels: Sequence[str]
) -> Column:
    """Return the label of the right-closed interval containing the value, or null if it is out of range."""
    value = as_column(value)
    bins = zip(edges[:-1], edges[1:], labels, strict=True)
    return coalesce(
        *[when((value > low) & (value <= high), label) for low, high, label in bins]
    )


def decode_codes(code: ColumnOrName, labels: Mapping[int, str]) -> Column:
    """Map a code to its label, or null if the code is unknown."""
    lookup = create_map(*[lit(item) for pair in labels.items() for item in pair])
    return try_element_at(lookup, as_column(code))


def vote_band(votes: ColumnOrName) -> Column:
    return threshold_band(votes, VOTE_BANDS, LOWEST_VOTE_BAND)


def volume_band(rating_count: ColumnOrName) -> Column:
    return threshold_band(rating_count, VOLUME_BANDS, LOWEST_VOLUME_BAND)


def quartile_label(percent_rank: ColumnOrName) -> Column:
    """Map a percent rank to a quartile from 1 to 4. Tied rows share a quartile, unlike with ``ntile``."""
    return threshold_band(percent_rank, {0.75: 4, 0.5: 3, 0.25: 2}, 1)


def is_top_vote_quartile(quartile: ColumnOrName = "quartile") -> Column:
    """Return whether a title is in the top quartile of its decade by vote count."""
    return as_column(quartile) == TOP_VOTE_QUARTILE


def age_band(age_code: ColumnOrName = "age_code") -> Column:
    return decode_codes(age_code, AGE_BANDS)


def runtime_bin(minutes: ColumnOrName = "runtime") -> Column:
    return interval_bin(minutes, RUNTIME_EDGES, RUNTIME_BINS)


def origin_stratum(split_us: bool = True) -> Column:
    """Return a title's country if it has one, a co-production label if it has several, or null if it has none.

    Requires the ``n_countries`` and ``sole_country`` columns, plus ``has_us`` when ``split_us`` is true.
    """
    if split_us:
        coproduction_label = when(col("has_us"), "coproduction_us").otherwise(
            "coproduction_other"
        )
    else:
        coproduction_label = lit("coproduction")
    return when(col("n_countries") > 1, coproduction_label).otherwise(
        col("sole_country")
    )
