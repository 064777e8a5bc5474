-- uses: clean_bridge_pairs title_frame
SELECT *, count(*) OVER (PARTITION BY slug) AS n_frame_titles
FROM (
    SELECT DISTINCT ON (title_id) *, slug IN (SELECT film_id FROM letterboxd_films) AS in_dump,
           (SELECT count(*) FROM letterboxd_ratings WHERE film_id = slug) AS n_ratings
    FROM clean_bridge_pairs SEMI JOIN title_frame USING (title_id)
    ORDER BY in_dump DESC, n_ratings DESC, slug
)
