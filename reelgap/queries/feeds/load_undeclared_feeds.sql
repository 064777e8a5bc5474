WITH lines AS (
    SELECT feed, line_no, raw_line,
           CASE WHEN regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",][^,]*|),)*')
                THEN [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
                      FOR field IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)]
           END AS fields
    FROM landing_lines WHERE feed IN ('box_office', 'ml32_movies')
), headers AS (
    SELECT feed, fields AS names FROM lines WHERE line_no = 1 AND fields IS NOT NULL GROUP BY feed, raw_line, fields
    QUALIFY row_number() OVER (PARTITION BY feed ORDER BY count(*) DESC, raw_line) = 1
), body AS MATERIALIZED (
    SELECT feed, row_number() OVER () AS line, fields, len(fields) = len(names) AS is_judged
    FROM lines JOIN headers USING (feed) WHERE line_no <> 1
), cells AS (
    SELECT *, [regexp_full_match(value, '-?(0|[1-9]\d{0,17})'), regexp_full_match(value, '-?(0|[1-9]\d{0,17})(\.\d+)?'),
               regexp_full_match(value, '\d{4}-\d\d-\d\d') AND (TRY_CAST(value AS DATE) >= DATE '0001-01-01') IS TRUE,
               true] AS fits
    FROM (SELECT feed, line, unnest(fields) AS value, generate_subscripts(fields, 1) AS place FROM body WHERE is_judged)
), choices AS (
    SELECT feed, place, [count(*) FILTER (fits[1]), count(*) FILTER (fits[2]), count(*) FILTER (fits[3])] AS n,
           if(100 * list_max(n) >= 95 * greatest(count(*) FILTER (value <> ''), 1), list_position(n, list_max(n)), 4)
               AS choice
    FROM cells GROUP BY feed, place
), judged AS (
    SELECT *, value <> '' AND NOT fits[choice] AS is_misfit FROM cells JOIN choices USING (feed, place)
), sizes AS (
    SELECT feed, count(*) AS n_lines,
           count(*) FILTER (is_judged AND line NOT IN (SELECT line FROM judged WHERE is_misfit)) AS n_good
    FROM body GROUP BY feed
)
SELECT feed, place::INTEGER AS column_no, column_name,
       ['bigint', 'double', 'date', 'string'][coalesce(min(choice), 4)] AS inferred_type,
       count(*) FILTER (value = '') AS n_missing, count(*) FILTER (is_misfit) AS n_misfit,
       coalesce(min(n_good), 0) AS n_loaded, coalesce(min(n_lines - n_good), 0) AS n_rejected
FROM (SELECT feed, unnest(names) AS column_name, generate_subscripts(names, 1) AS place FROM headers)
LEFT JOIN judged USING (feed, place) LEFT JOIN sizes USING (feed)
GROUP BY feed, place, column_name
