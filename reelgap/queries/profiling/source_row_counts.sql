UNPIVOT (
    SELECT (SELECT count(*) FROM imdb_basics) AS imdb_basics, (SELECT count(*) FROM imdb_ratings) AS imdb_ratings,
           (SELECT count(*) FROM imdb_akas) AS imdb_akas, (SELECT count(*) FROM movielens_links) AS movielens_links,
           (SELECT count(*) FROM ml1_users) AS ml1_users, (SELECT count(*) FROM ml1_ratings) AS ml1_ratings,
           (SELECT count(*) FROM letterboxd_films) AS letterboxd_films,
           (SELECT count(*) FROM letterboxd_ratings) AS letterboxd_ratings,
           (SELECT count(*) FROM ml32_ratings) AS ml32_ratings,
           (SELECT count(*) FROM landing_lines WHERE feed = 'box_office' AND line_no <> 1) AS box_office,
           (SELECT count(*) FROM landing_lines WHERE feed = 'ml1_movies') AS ml1_movies
) ON COLUMNS(*) INTO NAME table_name VALUE row_count
