-- uses: coverage_flags rating_volume
SELECT title_id, count(film_id) AS n_candidates, first(film_id ORDER BY film.n_ratings DESC, film_id) AS proposed_slug,
       coalesce(max(film.n_ratings), 0) AS n_ratings
FROM coverage_flags JOIN title_frame USING (title_id)
LEFT JOIN rating_volume film ON lower(film_name) = lower(title) AND release_year = year
WHERE NOT in_dump
GROUP BY title_id
