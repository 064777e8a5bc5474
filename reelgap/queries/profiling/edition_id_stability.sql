-- uses: read_movie_lists linked_titles rated_movies
SELECT movie_id, old_title, new_title,
       if(n_editions = 1, 'missing', if(old_title IS NOT DISTINCT FROM new_title, 'same', 'different')) AS status,
       title_id, (num_votes >= 1000) IS TRUE AS reaches_movie
FROM (
    SELECT movie_id, min(title) FILTER (feed = 'ml1_movies') AS old_title,
           min(title) FILTER (feed = 'ml32_movies') AS new_title, count(DISTINCT feed) AS n_editions
    FROM read_movie_lists GROUP BY movie_id HAVING bool_or(feed = 'ml1_movies')
)
LEFT JOIN linked_titles USING (movie_id) LEFT JOIN rated_movies USING (title_id)
