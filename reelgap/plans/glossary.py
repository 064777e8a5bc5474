"""Data dictionary for the analyst-facing tables: table grains and column descriptions."""

import re
from typing import NamedTuple


class Grain(NamedTuple):
    """A table's grain: what one row represents and the key columns that identify it."""

    row: str
    key: tuple[str, ...] = ("title_id",)


GRAINS = {
    "titles": Grain("title of the frame, the population of the study"),
    "title_countries": Grain(
        "validated title and production country", ("title_id", "country")
    ),
    "id_bridge": Grain("frame title, with its ids on the other platforms"),
    "title_metadata": Grain("frame title whose catalogue record has been confirmed"),
    "ratings_fact": Grain(
        "frame title and platform that has ratings for it", ("title_id", "platform")
    ),
    "demographic_fact": Grain(
        "frame title, age band and gender of raters",
        ("title_id", "age_code", "user_gender"),
    ),
    "normalized_ratings": Grain(
        "frame title and platform with enough ratings", ("title_id", "platform")
    ),
    "pair_divergence": Grain(
        "frame title and pair of platforms", ("title_id", "platform_a", "platform_b")
    ),
    "rating_drift": Grain(
        "frame title and year in which it was rated on ml32",
        ("title_id", "rating_year"),
    ),
    "age_band_deviation": Grain(
        "frame title and age band of the rater panel", ("title_id", "age_code")
    ),
    "age_gradient": Grain("age band of the rater panel", ("age_code",)),
    "coverage_funnel": Grain(
        "decade, vote band or the whole frame", ("grain", "bucket")
    ),
    "coverage_crosstab": Grain(
        "decade and vote band or quartile", ("axis", "decade", "bucket")
    ),
    "most_voted_coverage": Grain("decade", ("decade",)),
    "metadata_coverage": Grain("decade or the whole frame", ("bucket",)),
    "top_countries": Grain("country among the twenty with most titles", ("country",)),
    "certification_distribution": Grain("Brazilian age class", ("class_br",)),
    "id_arbitration": Grain(
        "frame title on whose catalogue id the two id sources disagree"
    ),
    "box_office_totals": Grain("frame title with takings"),
    "disagreement_cube": Grain(
        "pair and slice of titles",
        ("platform_a", "platform_b", "decade", "origin", "genre"),
    ),
    "component_scores": Grain("frame title with enough ratings on all four platforms"),
    "title_clusters": Grain("frame title with enough ratings on all four platforms"),
    "predicted_gaps": Grain("frame title with a gap between imdb and letterboxd"),
    "predicted_signs": Grain("frame title with a gap between imdb and letterboxd"),
}
UNKNOWN_GRAIN = Grain("row that was stored by another program", ())

# A qualified key ("table.column") applies to that table only.
COLUMN_DESCRIPTIONS = {
    "title_id": "The imdb id of the title: tt and seven or more digits.",
    "title": "The title by which the film is best known.",
    "original_title": "The title in the film's own language.",
    "year": "Year of release.",
    "decade": "First year of the decade of release.",
    "runtime": "Running time in minutes, as the source states it.",
    "titles.genres": "Up to three genres, separated by commas.",
    "popularity_pct": "Percent rank, from 0 to 1, of the title's imdb votes within its decade.",
    "quartile": "Quarter of popularity within the decade, from 1 to 4; 4 is the canon.",
    "n_countries": "Number of production countries; 0 without a confirmed record.",
    "sole_country": "The production country, if there is exactly one.",
    "has_us": "Whether the US is among the production countries.",
    "origin": "The sole country, or coproduction_us or coproduction_other.",
    "country": "Two-letter code of a production country; their order means nothing.",
    # IDs
    "tmdb_id": "The catalogue id: a confirmed one if there is any, or else the one proposed.",
    "slug": "The film's id on letterboxd.",
    "match_method": (
        "How the title got its catalogue id: both, primary or secondary name the id sources that were right; "
        "arbitrated, found and corrected say that the catalogue decided; unvalidated and none, that nothing holds."
    ),
    "slug_ambiguous": "Whether the id export offers several slugs for the title.",
    "slug_shared": "Whether the id export gives this slug to other titles too.",
    "primary_id": "The catalogue id according to the movie-id crosswalk.",
    "secondary_id": "The catalogue id according to the knowledge graph.",
    "previous_id": "The catalogue id that was proposed before validation.",
    "previous_method": "The match method before validation; conflict if the id sources disagreed.",
    "n_valid": "Number of catalogue records that name this title.",
    "final_id": "The catalogue id after validation.",
    "verdict": "Which id source was right: primary, secondary, other, or neither if no id was confirmed.",
    # Catalogue records
    "imdb_id": "The title id that the record names, always equal to title_id.",
    "release_date": "Date of first release; null if it is missing or no real date.",
    "vote_average": "Mean rating on tmdb, from 0 to 10.",
    "vote_count": "Number of ratings on tmdb.",
    "popularity": "The catalogue's own measure of recent attention.",
    "budget": "Production budget as the catalogue states it; 0 usually means unknown.",
    "revenue": "Takings as the catalogue states them; 0 usually means unknown.",
    "original_language": "Two-letter code of the original language.",
    "status": "The catalogue's release status.",
    "captured_at": "When the record was fetched, as the log states it.",
    "cert_br": "Brazilian age certification as written, preferably of a cinema release.",
    "cert_br_type": "Kind of release that cert_br comes from; 2 and 3 are cinema releases.",
    "cert_us": "US age certification as written, preferably of a cinema release.",
    "cert_us_type": "Kind of release that cert_us comes from; 2 and 3 are cinema releases.",
    "genres": "List of the catalogue's genres.",
    "keywords": "List of the catalogue's keywords.",
    "countries": "List of the codes of the production countries.",
    "country_names": "List of the names of the production countries.",
    "companies": "List of the production companies.",
    "languages": "List of the codes of the spoken languages.",
    "director": "The first director listed.",
    "directors": "List of all directors.",
    "lead_cast": "List of the names among the first five of the cast.",
    "class_br": "Brazilian age class: L, 10, 12, 14, 16 or 18; null if cert_br is none of them.",
    # Ratings
    "platform": "The rating platform.",
    "rating": "Mean rating on the platform's own scale.",
    "scale_min": "Lowest rating that the platform allows.",
    "scale_max": "Highest rating that the platform allows.",
    "n_votes": "Number of ratings behind the mean.",
    "collected_on": "Day on which the ratings were collected.",
    "measure_kind": "cumulative for the platform's whole history, window for a limited period.",
    "n_rated": "Number of raw ratings that have a value; kept where later deliveries can be merged in.",
    "rating_tenths": "Sum of those raw ratings, in tenths.",
    "age_code": "The panel's code of an age band: 1, 18, 25, 35, 45, 50 or 56.",
    "age_band": "The ages that age_code stands for; null for an unknown code.",
    "user_gender": "Gender as the raters stated it: F or M.",
    "n_ratings": "Number of ratings.",
    "mean_rating": "Mean of those ratings.",
    "z": "Standard deviations between the rating and the mean of the titles compared.",
    "pct": "Share, from 0 to 1, of the other titles compared that are rated lower.",
    "platform_a": "The platform of the pair that comes first in the alphabet.",
    "platform_b": "The platform of the pair that comes second in the alphabet.",
    "gap_z": "z_b minus z_a: positive if platform_b places the film higher.",
    "gap_pct": "pct_b minus pct_a: positive if platform_b places the film higher.",
    "rating_year": "UTC year in which the ratings were given.",
    "title_mean": "Mean of all the title's ratings in this table.",
    "deviation": "mean_rating minus title_mean.",
    "mean_deviation": "Mean distance of the band's ratings from the mean of the title rated.",
    "deviation_f": "mean_deviation of the women in the band.",
    "deviation_m": "mean_deviation of the men in the band.",
    # Coverage
    "grain": "What the bucket is: total, decade or vote_band.",
    "axis": "What the bucket is: vote_band or quartile.",
    "bucket": "The decade, vote band or quartile that is summarised; all for the whole frame.",
    "n_titles": "Number of titles.",
    "small_sample": "Whether the cell has too few titles to be trusted.",
    "n_slug": "Titles with a slug.",
    "n_dump": "Titles whose slug is in the letterboxd dump.",
    "n_1": "Titles with a letterboxd rating.",
    "n_30": "Titles with 30 or more letterboxd ratings.",
    "n_100": "Titles with 100 or more letterboxd ratings.",
    "n_top": "Number of the decade's most-voted titles that are looked at, 200 at most.",
    "pct_30_all": "Percentage of all the decade's titles with 30 or more letterboxd ratings.",
    "pct_100_all": "Percentage of all the decade's titles with 100 or more letterboxd ratings.",
    "pct_30_top": "Percentage of the most-voted titles with 30 or more letterboxd ratings.",
    "pct_100_top": "Percentage of the most-voted titles with 100 or more letterboxd ratings.",
    "n_validated": "Titles with a confirmed catalogue record.",
    "n_country": "Titles with a production country.",
    "n_one_country": "Titles with exactly one production country.",
    "n_cert_br": "Titles with a Brazilian certification.",
    "n_class_br": "Titles with a Brazilian age class.",
    "n_class_cinema": "Titles whose Brazilian age class is that of a cinema release.",
    "n_cert_us": "Titles with a US certification.",
    "n_only_us": "Titles with a US certification but no Brazilian one.",
    "n_sole": "Titles that the country produced alone.",
    "pct_frame": "n_titles as a percentage of the frame.",
    "min_age": "The class as an age, to sort by; 0 for L.",
    "n_cinema": "Titles that have the class from a cinema release.",
    "pct_classified": "n_titles as a percentage of all titles with a class.",
    # Box office, cube and models
    "n_entries": "Number of distinct daily entries.",
    "first_date": "First day with takings.",
    "last_date": "Last day with takings.",
    "total_revenue": "Sum of the daily takings.",
    "max_theaters": "Most cinemas that showed the film on one day.",
    "genre": "A genre, or (all); a title counts in each of its genres.",
    "mean_gap": "Mean of the titles' gap_z.",
    "sd_gap": "Sample standard deviation of the titles' gap_z.",
    "cluster": "Number of the group of titles that the audiences place alike.",
    "distance": "Distance of the title's z-scores from the centre of its cluster.",
    "is_test": "Whether the title was held out when the model was fitted.",
    "predicted_gap": "gap_z as predicted from the film's attributes.",
    "label": "Whether gap_z is positive.",
    "probability": "Predicted probability that gap_z is positive.",
    "predicted": "Whether that probability is a half or more.",
}


def get_column_description(table: str, column: str) -> str | None:
    """Return a column's description, or None if this library does not write the column."""
    if description := COLUMN_DESCRIPTIONS.get(
        f"{table}.{column}"
    ) or COLUMN_DESCRIPTIONS.get(column):
        return description
    if (match := re.fullmatch(r"(\w+)_([ab])", column)) and match[
        1
    ] in COLUMN_DESCRIPTIONS:
        return f"On platform_{match[2]}, among the titles that both platforms have: {COLUMN_DESCRIPTIONS[match[1]]}"
    prefix, _, suffix = column.partition("_")
    if prefix == "pct" and f"n_{suffix}" in COLUMN_DESCRIPTIONS:
        return f"n_{suffix} as a percentage of n_titles."
    return {
        "z": f"The title's z on {suffix}.",
        "score": f"The title's place on principal component {suffix}.",
    }.get(prefix)
