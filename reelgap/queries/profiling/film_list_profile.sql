SELECT count(*) AS n_films, count(*) FILTER (film_id = 'null') AS n_named_null,
       count(*) - count(release_year) AS n_no_year, min(release_year) AS first_year, max(release_year) AS last_year
FROM letterboxd_films
