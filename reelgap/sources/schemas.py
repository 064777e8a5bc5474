"""Explicit schemas for the raw sources. Types are only inferred during profiling."""

TABLES = {
    "imdb_basics": """
        title_id string, title_type string, primary_title string, original_title string, is_adult int,
        start_year int, end_year int, runtime_minutes int, genres string""",
    "imdb_ratings": "title_id string, average_rating decimal(3,1), num_votes int",
    "imdb_akas": """
        title_id string, alias_no int, title string, region_code string, language_code string,
        alias_types string, alias_attributes string, is_original int""",
    "movielens_links": "movie_id bigint, imdb_id string, tmdb_id bigint",
    "ml32_ratings": "user_id bigint, movie_id bigint, rating decimal(2,1), ts bigint",
    "ml1_users": "user_id bigint, gender string, age_code int, occupation int, zip_code string",
    "ml1_ratings": "user_id bigint, movie_id bigint, rating int, ts bigint",
    "letterboxd_films": "film_id string, film_name string, release_year int, poster_url string",
    "letterboxd_ratings": "user_name string, film_id string, rating decimal(2,1)",
    "wikidata_ids": "imdb string, lb string, tmdb string",
    "film_listings": "listing_id bigint, listed_name string, release_year int, show_date date",
    "rating_retractions": "request_id bigint, kind string, user_id bigint, delivery_year int",
}

# Unparsed text, one row per line of a file.
NUMBERED_LINES_SCHEMA = "file_name string, line_no bigint, raw_line string"
FEED_LINES_SCHEMA = f"{NUMBERED_LINES_SCHEMA}, feed string"

# Metadata that the crawler logs with each catalogue response: string fields, and integer fields with their types.
ENVELOPE_STRING_FIELDS = ("kind", "title_id", "captured_at")
ENVELOPE_NUMERIC_FIELDS = {
    "requested_id": "bigint",
    "round_no": "int",
    "http_status": "int",
    "attempts": "int",
}

_NAME_ARRAY_TYPE = "array<struct<name string>>"

# The response fields that identify the film or list the ids returned by a search.
IDENTITY_PAYLOAD_SCHEMA = "id bigint, external_ids struct<imdb_id string>, movie_results array<struct<id variant>>"

MOVIE_PAYLOAD_SCHEMA = f"""
    {IDENTITY_PAYLOAD_SCHEMA}, title string, original_title string, release_date string,
    vote_average double, vote_count bigint, popularity double, runtime int, budget bigint, revenue bigint,
    original_language string, status string,
    genres {_NAME_ARRAY_TYPE}, keywords struct<keywords {_NAME_ARRAY_TYPE}, results {_NAME_ARRAY_TYPE}>, production_companies {_NAME_ARRAY_TYPE},
    production_countries array<struct<iso_3166_1 string, name string>>,
    spoken_languages array<struct<iso_639_1 string>>,
    credits struct<`cast` {_NAME_ARRAY_TYPE}, crew array<struct<job string, name string>>>,
    release_dates struct<results array<struct<
        iso_3166_1 string, release_dates array<struct<certification string, type int, release_date string>>>>>"""
