-- uses: rated_movies
SELECT title_id, primary_title AS title, original_title, start_year AS year, decade, runtime_minutes AS runtime, genres,
       percent_rank() OVER (PARTITION BY decade ORDER BY num_votes) AS popularity_pct,
       least(floor(popularity_pct * 4) + 1, 4)::INTEGER AS quartile
FROM rated_movies
WHERE num_votes >= 5000 AND start_year BETWEEN 1930 AND 2023
