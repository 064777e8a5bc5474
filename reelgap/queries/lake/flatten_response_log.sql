-- uses: last_successes
SELECT title_id, tmdb_id, response ->> '$.external_ids.imdb_id' AS imdb_id,
       response ->> 'title' AS title, response ->> 'original_title' AS original_title,
       CASE WHEN regexp_full_match(response ->> 'release_date', '\d{4}-\d\d-\d\d')
                 AND NOT starts_with(response ->> 'release_date', '0000')
            THEN TRY_CAST(response ->> 'release_date' AS DATE) END AS release_date,
       (response ->> 'vote_average')::DOUBLE AS vote_average, (response ->> 'vote_count')::BIGINT AS vote_count,
       (response ->> 'popularity')::DOUBLE AS popularity, (response ->> 'runtime')::INTEGER AS runtime,
       (response ->> 'budget')::BIGINT AS budget, (response ->> 'revenue')::BIGINT AS revenue,
       response ->> 'original_language' AS original_language, response ->> 'status' AS status, captured_at
FROM last_successes
