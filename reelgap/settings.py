"""Study configuration: platforms, population filters and minimum sample sizes."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date
from typing import Self

from reelgap.functions.ids import BLANK_NODE_PREFIX, CATALOG_URL_MARKER

# Whether a measure covers a platform's full history or a limited time window.
CUMULATIVE, WINDOW = "cumulative", "window"


@dataclass(frozen=True)
class Platform:
    """A rating platform with its inclusive rating scale, collection date and time coverage."""

    name: str
    scale_min: float
    scale_max: float
    collected_on: date
    measure_kind: str = CUMULATIVE


IMDB = Platform("imdb", 1.0, 10.0, date(2026, 9, 13))
LETTERBOXD = Platform("letterboxd", 0.5, 5.0, date(2023, 10, 10))
ML32 = Platform("ml32", 0.5, 5.0, date(2023, 10, 13))
TMDB = Platform("tmdb", 0.0, 10.0, date(2026, 9, 13))
PANEL = Platform("ml1", 1.0, 5.0, date(2003, 2, 28), WINDOW)


@dataclass(frozen=True)
class Settings:
    """Parameters of a study. The defaults define the standard study."""

    # Sampling frame: movies in this inclusive year range with at least this many IMDb votes.
    years: tuple[int, int] = (1930, 2023)
    min_votes: int = 5000
    # Minimum ratings per platform or per year for a title's mean to be considered reliable.
    min_ratings: int = 30
    # Minimum titles per reported cell, per country stratum, and in every age band of a genre.
    min_cell_titles: int = 30
    min_origin_titles: int = 100
    min_genre_titles: int = 50
    # Thresholds enforced by the integrity checks.
    min_frame_titles: int = 15000
    rating_years: tuple[int, int] = (1995, 2023)
    # Markers for unknown values (blank nodes) and catalog URLs in the ID export.
    blank_node_prefix: str = BLANK_NODE_PREFIX
    catalog_url_marker: str = CATALOG_URL_MARKER

    imdb: Platform = IMDB
    letterboxd: Platform = LETTERBOXD
    ml32: Platform = ML32
    tmdb: Platform = TMDB
    panel: Platform = PANEL

    @property
    def platforms(self) -> tuple[Platform, ...]:
        """The platforms included in the ratings fact table."""
        return self.imdb, self.letterboxd, self.ml32, self.tmdb

    @property
    def platform_names(self) -> list[str]:
        return [platform.name for platform in self.platforms]

    def with_collection_dates(self, dates: Mapping[str, date]) -> Self:
        """Return a copy of these settings with new collection dates for the named platforms."""
        field_by_platform = {
            value.name: field
            for field, value in vars(self).items()
            if isinstance(value, Platform)
        }
        if unknown := dates.keys() - field_by_platform.keys():
            raise ValueError(f"Unknown platforms: {', '.join(sorted(unknown))}")
        updates = {
            field_by_platform[name]: replace(
                getattr(self, field_by_platform[name]), collected_on=day
            )
            for name, day in dates.items()
        }
        return replace(self, **updates)


DEFAULT_SETTINGS = Settings()
