"""The 26 integrity checks that the silver and gold layers must pass before they are published.

The ``*_rules`` functions return rules that need only a single pass over one table, so they are evaluated while that
table is written. Uniqueness and cross-table checks need a shuffle, so they read the stored keys back.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from reelgap.functions.bands import AGE_BANDS
from reelgap.functions.dates import decade_of
from reelgap.functions.numeric import is_finite
from reelgap.functions.payload import AGE_CLASSES
from reelgap.operators.demographics import DEMOGRAPHIC_KEY
from reelgap.operators.divergence import PAIR_KEY
from reelgap.operators.facts import FACT_KEY
from reelgap.operators.metadata import count_countries_per_title
from reelgap.operators.quality import (
    Check,
    Rule,
    in_accepted_values,
    check_foreign_key,
    check_invariant,
    check_key_parity,
    check_reconciles,
    check_row_count,
    check_total,
    check_unique,
    in_range,
)
from reelgap.operators.validation import VALIDATED_METHODS
from reelgap.settings import CUMULATIVE, DEFAULT_SETTINGS, WINDOW, Platform, Settings

GAP_TOLERANCE = 1e-9


def title_rules(titles: DataFrame, settings: Settings) -> dict[str, Rule]:
    return {
        "large": check_row_count(titles, at_least=settings.min_frame_titles),
        "dated": check_invariant(
            titles,
            in_range("year", *settings.years),
            col("decade") == decade_of("year"),
        ),
        "ranked": check_invariant(
            titles, in_range("popularity_pct", 0, 1, nullable=False)
        ),
        "sole_if_one": check_invariant(
            titles, col("sole_country").isNotNull() == (col("n_countries") == 1)
        ),
    }


def bridge_rules(bridge: DataFrame, settings: Settings) -> dict[str, Rule]:
    return {
        "settled": check_invariant(
            bridge, in_accepted_values("match_method", VALIDATED_METHODS)
        )
    }


def metadata_rules(metadata: DataFrame, settings: Settings) -> dict[str, Rule]:
    return {
        "own_record": check_invariant(metadata, col("imdb_id") == col("title_id")),
        "known_class": check_invariant(
            metadata, in_accepted_values("class_br", AGE_CLASSES)
        ),
    }


def fact_rules(
    fact: DataFrame, settings: Settings, added: Sequence[Platform] = ()
) -> dict[str, Rule]:
    measure_kinds = {
        platform.name: platform.measure_kind
        for platform in (*settings.platforms, *added)
    }
    is_windowed = col("platform").isin(
        [name for name, kind in measure_kinds.items() if kind == WINDOW]
    )
    has_expected_kind = col("measure_kind").eqNullSafe(
        when(is_windowed, WINDOW).otherwise(CUMULATIVE)
    )
    return {
        "known_platform": check_invariant(
            fact, in_accepted_values("platform", list(measure_kinds))
        ),
        "on_scale": check_invariant(
            fact, in_range("rating", col("scale_min"), col("scale_max"), nullable=False)
        ),
        "voted": check_invariant(fact, in_range("n_votes", 1, nullable=False)),
        "labelled": check_invariant(
            fact, col("collected_on").isNotNull(), has_expected_kind
        ),
    }


def demographic_rules(demographic: DataFrame, settings: Settings) -> dict[str, Rule]:
    is_on_scale = in_range(
        "mean_rating", settings.panel.scale_min, settings.panel.scale_max
    )
    is_windowed = in_accepted_values("measure_kind", [WINDOW], nullable=False)
    return {
        "sound_cell": check_invariant(
            demographic, is_on_scale, in_range("n_ratings", 1), is_windowed
        )
    }


def normalized_rules(normalized: DataFrame, settings: Settings) -> dict[str, Rule]:
    conditions = (
        in_range("n_votes", settings.min_ratings),
        col("z").isNotNull(),
        is_finite("z"),
        in_range("pct", 0, 1),
    )
    return {"placed": check_invariant(normalized, *conditions)}


def pair_rules(pairs: DataFrame, settings: Settings) -> dict[str, Rule]:
    return {
        "ordered": check_invariant(pairs, col("platform_a") < col("platform_b")),
        "gap_adds_up": check_invariant(
            pairs, F.abs(col("gap_z") - (col("z_b") - col("z_a"))) <= GAP_TOLERANCE
        ),
    }


def drift_rules(drift: DataFrame, settings: Settings) -> dict[str, Rule]:
    is_valid_year = in_range("rating_year", *settings.rating_years)
    return {
        "sound_year": check_invariant(drift, in_range("n_ratings", 1), is_valid_year)
    }


def gradient_rules(gradient: DataFrame, settings: Settings) -> dict[str, Rule]:
    return {"all_bands": check_row_count(gradient, exactly=len(AGE_BANDS))}


def build_dimension_checks(
    titles: DataFrame,
    countries: DataFrame,
    bridge: DataFrame,
    metadata: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> list[Check]:
    """Build checks 1 to 11, covering the title dimension, its countries, the validated bridge and the metadata."""
    rules = (
        title_rules(titles, settings)
        | bridge_rules(bridge, settings)
        | metadata_rules(metadata, settings)
    )
    countries_reconcile = check_reconciles(
        titles,
        count_countries_per_title(countries),
        "title_id",
        {"n_countries": 0, "has_us": False},
    )
    metadata_is_unique = check_unique(metadata, ["title_id"])
    return [
        Check(1, "the frame is large enough", rules["large"]),
        Check(2, "no title repeats", check_unique(titles, ["title_id"])),
        Check(3, "years lie in the frame and in their decade", rules["dated"]),
        Check(4, "every title has a popularity rank", rules["ranked"]),
        Check(5, "only one-country titles have a sole country", rules["sole_if_one"]),
        Check(6, "country columns agree with the country list", countries_reconcile),
        Check(
            7,
            "no country repeats within a title",
            check_unique(countries, ["title_id", "country"]),
        ),
        Check(
            8,
            "the bridge holds exactly the frame",
            check_key_parity(titles, bridge, "title_id"),
        ),
        Check(9, "every match method is a validated one", rules["settled"]),
        Check(
            10,
            "a title has one record, and it is its own",
            metadata_is_unique,
            rules["own_record"],
        ),
        Check(11, "age classes are known", rules["known_class"]),
    ]


def build_fact_checks(
    fact: DataFrame,
    demographic: DataFrame,
    titles: DataFrame,
    panel: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    added: Sequence[Platform] = (),
    panel_count_col: str | None = None,
) -> list[Check]:
    """Build checks 12 to 21, which validate the ratings fact and reconcile the demographic fact with ``panel``.

    ``added`` lists platforms the fact may contain besides those in the settings, each with its own measure kind.
    ``panel`` holds the raw panel ratings. If it is pre-aggregated, ``panel_count_col`` names its count column.
    """
    rules = fact_rules(fact, settings, added) | demographic_rules(demographic, settings)
    imdb_row_count = count_if(col("platform") == settings.imdb.name)
    panel_total_matches = check_total(
        demographic, F.sum("n_ratings"), panel, panel_count_col
    )
    return [
        Check(
            12,
            "every rated title is in the frame",
            check_foreign_key(fact, titles, "title_id"),
        ),
        Check(13, "a title has one rating per platform", check_unique(fact, FACT_KEY)),
        Check(14, "platforms are known", rules["known_platform"]),
        Check(15, "ratings lie on their scale", rules["on_scale"]),
        Check(16, "every rating has votes", rules["voted"]),
        Check(17, "ratings are dated and of their platform's kind", rules["labelled"]),
        Check(
            18, "imdb rates the whole frame", check_total(fact, imdb_row_count, titles)
        ),
        Check(
            19,
            "no demographic cell repeats",
            check_unique(demographic, DEMOGRAPHIC_KEY),
        ),
        Check(20, "demographic cells are plausible", rules["sound_cell"]),
        Check(21, "demographic cells hold every panel rating", panel_total_matches),
    ]


def build_gold_checks(
    normalized: DataFrame,
    pairs: DataFrame,
    drift: DataFrame,
    gradient: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> list[Check]:
    """Build checks 22 to 26, covering normalised ratings, pair divergence, drift and the age gradient."""
    rules = normalized_rules(normalized, settings) | pair_rules(pairs, settings)
    rules |= drift_rules(drift, settings) | gradient_rules(gradient, settings)
    return [
        Check(22, "normalised ratings are reliable and finite", rules["placed"]),
        Check(
            23,
            "each pair occurs once, in order",
            rules["ordered"],
            check_unique(pairs, ["title_id", *PAIR_KEY]),
        ),
        Check(24, "a gap is the difference of its z-scores", rules["gap_adds_up"]),
        Check(25, "drift years have ratings and are plausible", rules["sound_year"]),
        Check(26, "the age gradient has one row per band", rules["all_bands"]),
    ]
