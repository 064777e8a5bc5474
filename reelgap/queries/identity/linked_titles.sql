-- Every crosswalk row with the title id that it points at, if any.
SELECT movie_id, tmdb_id,
       CASE WHEN regexp_full_match(imdb_id, '\d{1,18}') THEN format('tt{:07d}', TRY_CAST(imdb_id AS BIGINT)) END
           AS title_id
FROM movielens_links
