-- The last successful fetch per title and catalogue id.
-- uses: log_records
SELECT title_id, requested_id AS tmdb_id, file_name, line_no, captured_at, response
FROM log_records
WHERE file_name LIKE 'movie-%' AND http_status = 200 AND has_body AND title_id IS NOT NULL AND requested_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY title_id, requested_id ORDER BY unfinished DESC, file_name DESC, line_no DESC) = 1
