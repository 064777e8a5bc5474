-- Each frame title's runtime bin and distinct genres.
-- uses: title_frame
SELECT title_id,
       CASE WHEN runtime BETWEEN 1 AND 89 THEN 'short' WHEN runtime BETWEEN 90 AND 120 THEN 'medium'
            WHEN runtime BETWEEN 121 AND 10000 THEN 'long' END AS runtime_bin,
       list_distinct([nullif(trim(entry, ' '), '') FOR entry IN string_split(coalesce(genres, ''), ',')]) AS genre_list
FROM title_frame
