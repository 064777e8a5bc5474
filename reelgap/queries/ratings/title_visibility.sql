-- uses: build_ratings_fact
SELECT title_id, votes['imdb'] AS votes_imdb, coalesce(votes['letterboxd'], 0) AS votes_letterboxd,
       coalesce(votes['ml32'], 0) AS votes_ml32, coalesce(votes['tmdb'], 0) AS votes_tmdb,
       cardinality(votes)::BIGINT AS n_platforms, 1000 * votes_letterboxd / votes_imdb AS visibility
FROM (SELECT title_id, map_from_entries(list((platform, n_votes))) AS votes FROM build_ratings_fact GROUP BY title_id)
