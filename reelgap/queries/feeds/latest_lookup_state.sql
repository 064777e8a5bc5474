-- uses: log_records
SELECT kind, title_id, requested_id, file_name, line_no, http_status, has_body,
       response ->> '$.external_ids.imdb_id' AS imdb_id,
       coalesce(array_to_string([hit::VARCHAR FOR hit IN json_extract(response, '$.movie_results[*].id')
                                 IF json_type(hit) IN ('BIGINT', 'UBIGINT')], ','), '') AS found_ids,
       coalesce(http_status = 404 OR (http_status = 200 AND has_body), false) AS is_final
FROM log_records
QUALIFY row_number() OVER (
    PARTITION BY kind, title_id, requested_id ORDER BY unfinished DESC, file_name DESC, line_no DESC) = 1
