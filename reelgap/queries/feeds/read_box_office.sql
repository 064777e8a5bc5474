-- uses: feed_fields
WITH judged AS (
    SELECT file_name, line_no,
           coalesce(len(fields) = 6 AND regexp_full_match(fields[2], '\d{4}-\d\d-\d\d')
                    AND TRY_CAST(fields[2] AS DATE) >= DATE '0001-01-01'
                    AND regexp_full_match(fields[4], '\d{0,18}')
                    AND regexp_full_match(fields[5], '\d{0,18}'), false) AS is_good,
           CASE WHEN is_good THEN [nullif(field, '') FOR field IN fields] END AS good
    FROM feed_fields
    WHERE feed = 'box_office'
)
SELECT file_name, line_no, is_good, good[1] AS entry_id, good[2]::DATE AS show_date, good[3] AS title,
       good[4]::BIGINT AS revenue, good[5]::BIGINT AS theaters, good[6] AS distributor
FROM judged
