"""Break down the rating gap between two platforms by decade, popularity, origin, runtime, genre and age certification.

``gaps`` holds one platform pair's ``title_id`` and ``gap_z`` with the title's ``decade`` and ``quartile``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    array_union,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    stddev_samp,
    when,
)

from reelgap.functions.bands import is_top_vote_quartile, runtime_bin
from reelgap.functions.numeric import ci95_half_width, correlation
from reelgap.functions.text import distinct_genres
from reelgap.operators.divergence import PAIR_KEY
from reelgap.operators.reshape import handle_small_cells, pivot_wide, unpivot_measures
from reelgap.settings import DEFAULT_SETTINGS

CELL_KEY = ("decade", "quartile")
QUARTILES = (1, 2, 3, 4)
ALL, UNKNOWN = "(all)", "unknown"


def compute_gap_by_cell(
    gaps: DataFrame, min_titles: int = DEFAULT_SETTINGS.min_cell_titles
) -> DataFrame:
    """Compute the mean gap per decade and popularity quartile."""
    cells = gaps.groupBy(*CELL_KEY).agg(
        count("*").alias("n_titles"), avg("gap_z").alias("mean_gap")
    )
    return handle_small_cells(cells, min_titles)


def pivot_gap_by_quartile(cells: DataFrame) -> DataFrame:
    """Pivot the output of ``compute_gap_by_cell`` to one row per decade and one column per quartile."""
    return pivot_wide(cells, ["decade"], "quartile", QUARTILES, {"mean_gap": "gap_q{}"})


def with_controlled_gap(gaps: DataFrame) -> DataFrame:
    """Add ``gap_controlled``, the residual after subtracting the mean gap of the title's decade and quartile."""
    # Small enough to broadcast: four rows per decade of the frame.
    cell_means = broadcast(gaps.groupBy(*CELL_KEY).agg(avg("gap_z").alias("cell_gap")))
    residual = col("gap_z") - col("cell_gap")
    return gaps.join(cell_means, list(CELL_KEY)).select(
        *gaps.columns, residual.alias("gap_controlled")
    )


def _compute_group_effects(
    df: DataFrame, group_cols: Sequence[str], gap_col: str = "gap_controlled"
) -> DataFrame:
    """Compute the mean gap, its standard deviation and the 95% CI half-width per non-null group."""
    grouped = df.dropna(subset=list(group_cols)).groupBy(*group_cols)
    return grouped.agg(
        count("*").alias("n_titles"),
        avg(gap_col).alias("mean_gap"),
        stddev_samp(gap_col).alias("sd_gap"),
        ci95_half_width(gap_col).alias("ci95"),
    )


def compute_origin_effect(
    controlled_gaps: DataFrame,
    titles: DataFrame,
    min_titles: int = DEFAULT_SETTINGS.min_origin_titles,
) -> DataFrame:
    """Compute the mean controlled gap per country of origin."""
    with_origin = controlled_gaps.join(titles.select("title_id", "origin"), "title_id")
    return handle_small_cells(
        _compute_group_effects(with_origin, ["origin"]), min_titles
    )


def runtime_effect(controlled_gaps: DataFrame) -> DataFrame:
    """Compute the mean raw and controlled gaps of short, medium and long films."""
    binned = controlled_gaps.withColumn("runtime_bin", runtime_bin())
    measures = unpivot_measures(
        binned, ["runtime_bin"], {"gap_z": "raw", "gap_controlled": "controlled"}, "gap"
    )
    return _compute_group_effects(measures, ["runtime_bin", "measure"], "gap").drop(
        "sd_gap"
    )


def compute_runtime_effect_by_genre(
    controlled_gaps: DataFrame, min_titles: int = DEFAULT_SETTINGS.min_cell_titles
) -> DataFrame:
    """Compute the mean controlled gap per runtime bin within each genre, since runtime and genre are correlated."""
    per_genre = controlled_gaps.withColumn("genre", explode(distinct_genres("genres")))
    binned = per_genre.withColumn("runtime_bin", runtime_bin())
    return handle_small_cells(
        _compute_group_effects(binned, ["genre", "runtime_bin"]), min_titles
    ).drop("sd_gap")


def compute_certification_effect(
    controlled_gaps: DataFrame,
    metadata: DataFrame,
    min_titles: int = DEFAULT_SETTINGS.min_cell_titles,
) -> DataFrame:
    """Compute the mean controlled gap per Brazilian age certification."""
    effects = _compute_group_effects(
        controlled_gaps.join(metadata.select("title_id", "class_br"), "title_id"),
        ["class_br"],
    )
    flagged = handle_small_cells(effects, min_titles, "flag")
    return flagged.select("class_br", "n_titles", "small_sample", "mean_gap", "ci95")


def compute_canon_series(normalized: DataFrame, titles: DataFrame) -> DataFrame:
    """Compute each platform's mean rating and mean z-score per decade, for the canon (top vote quartile) only."""
    canon_ratings = normalized.join(
        titles.filter(is_top_vote_quartile()).select("title_id", "decade"), "title_id"
    )
    return canon_ratings.groupBy("decade", "platform").agg(
        count("*").alias("n_titles"),
        avg("rating").alias("mean_rating"),
        avg("z").alias("mean_z"),
    )


def pair_agreement(divergence: DataFrame) -> DataFrame:
    """Compute the correlation and gap statistics of each platform pair over all its common titles."""
    return divergence.groupBy(*PAIR_KEY).agg(
        count("*").alias("n_titles"),
        correlation("z_a", "z_b").alias("correlation"),
        stddev_samp("gap_z").alias("sd_gap"),
        avg(F.abs("gap_z")).alias("mean_abs_gap"),
    )


def compute_pair_dispersion(
    divergence: DataFrame,
    titles: DataFrame,
    min_titles: int = DEFAULT_SETTINGS.min_cell_titles,
) -> DataFrame:
    """Compute the standard deviation of each pair's gap per decade, for all titles and for the top vote quartile."""
    scopes = when(is_top_vote_quartile(), lit(["all", "canon"])).otherwise(lit(["all"]))
    scoped = divergence.join(
        titles.select("title_id", *CELL_KEY), "title_id"
    ).withColumn("scope", explode(scopes))
    cells = scoped.groupBy("scope", *PAIR_KEY, "decade").agg(
        count("*").alias("n_titles"), stddev_samp("gap_z").alias("sd_gap")
    )
    return handle_small_cells(cells, min_titles)


def build_disagreement_cube(
    divergence: DataFrame,
    titles: DataFrame,
    min_titles: int = DEFAULT_SETTINGS.min_cell_titles,
) -> DataFrame:
    """Build a cube of each pair's gap by decade, origin and genre, with ``(all)`` marking a rolled-up dimension."""
    genres = distinct_genres("genres")
    # Rolling up the exploded genres would double-count multi-genre titles, so each title gets one (all) entry instead.
    genre_slices = array_union(
        when(array_size(genres) > 0, genres).otherwise(lit([UNKNOWN])), lit([ALL])
    )
    dimensions = titles.select(
        "title_id",
        col("decade").cast("string"),
        coalesce("origin", lit(UNKNOWN)).alias("origin"),
        genre_slices.alias("genres"),
    )
    exploded = divergence.join(dimensions, "title_id").withColumn(
        "genre", explode("genres")
    )
    base_cols = [*PAIR_KEY, "genre"]
    grouping_sets = [
        [*base_cols, *extra_cols]
        for extra_cols in ([], ["decade"], ["origin"], ["decade", "origin"])
    ]
    cells = exploded.groupingSets(
        grouping_sets, *PAIR_KEY, "decade", "origin", "genre"
    ).agg(
        count("*").alias("n_titles"),
        avg("gap_z").alias("mean_gap"),
        stddev_samp("gap_z").alias("sd_gap"),
    )
    return handle_small_cells(cells, min_titles).fillna(ALL, ["decade", "origin"])
