-- uses: feed_fields
SELECT feed, file_name, line_no, TRY_CAST(fields[1] AS BIGINT) AS movie_id,
       nullif(fields[2], '') AS title, nullif(fields[3], '') AS genres
FROM feed_fields
WHERE feed IN ('ml1_movies', 'ml32_movies') AND len(fields) = 3 AND regexp_full_match(fields[1], '\d{1,18}')
