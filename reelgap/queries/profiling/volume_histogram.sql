SELECT ['e. <10', 'd. 10-30', 'c. 30-100', 'b. 100-1000', 'a. 1000+'][
           1 + len([cut FOR cut IN [10, 30, 100, 1000] IF volume >= cut])] AS volume_band,
       count(*) AS n_films, sum(volume)::BIGINT AS n_ratings
FROM (SELECT count(*) AS volume FROM letterboxd_ratings GROUP BY film_id) GROUP BY 1
