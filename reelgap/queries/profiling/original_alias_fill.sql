-- uses: movie_aliases
SELECT count(*) AS n_rows, count(region_code) AS n_with_region, count(language_code) AS n_with_language
FROM movie_aliases WHERE is_original = 1
