-- Movies that have votes, with their vote band.
SELECT *, ['f. <100', 'e. 100-1k', 'd. 1k-5k', 'c. 5k-25k', 'b. 25k-100k', 'a. 100k+'][
           1 + len([cut FOR cut IN [100, 1000, 5000, 25000, 100000] IF num_votes >= cut])] AS vote_band,
       start_year - start_year % 10 AS decade
FROM imdb_basics JOIN imdb_ratings USING (title_id)
WHERE title_type = 'movie'
