-- uses: rated_movies linked_titles
SELECT bucket, count(DISTINCT title_id) AS n_movies, count(DISTINCT linked_titles.title_id) AS n_linked,
       count(DISTINCT title_id) FILTER (tmdb_id IS NOT NULL) AS n_with_id, n_movies - n_with_id AS n_need_search,
       round(1000 * n_linked / n_movies) / 10 AS pct_linked, round(1000 * n_with_id / n_movies) / 10 AS pct_with_id
FROM (SELECT title_id, vote_band AS bucket FROM rated_movies
      UNION ALL SELECT title_id, 'all 1k+' FROM rated_movies WHERE num_votes >= 1000)
LEFT JOIN linked_titles USING (title_id) GROUP BY bucket
