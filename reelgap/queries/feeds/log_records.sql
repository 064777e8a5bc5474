-- The lines of the lookup log that are complete JSON objects, with their envelope.
SELECT file_name, line_no, file_name LIKE '%.part' AS unfinished,
       doc ->> 'kind' AS kind, doc ->> 'title_id' AS title_id,
       TRY_CAST(regexp_extract((doc -> 'requested_id')::VARCHAR, '^-?\d+$') AS BIGINT) AS requested_id,
       TRY_CAST(regexp_extract((doc -> 'http_status')::VARCHAR, '^-?\d+$') AS INTEGER) AS http_status,
       TRY_CAST(regexp_extract((doc -> 'attempts')::VARCHAR, '^-?\d+$') AS INTEGER) AS attempts,
       doc ->> 'captured_at' AS captured_at, doc -> 'response' AS response,
       coalesce(json_type(doc, '$.response') = 'OBJECT' AND len(json_keys(doc, '$.response')) > 0, false) AS has_body
FROM (SELECT *, CASE WHEN json_valid(raw_line) THEN raw_line::JSON END AS doc FROM tmdb_log)
WHERE json_type(doc) = 'OBJECT' AND (file_name LIKE '%.jsonl' OR file_name LIKE '%.jsonl.part')
