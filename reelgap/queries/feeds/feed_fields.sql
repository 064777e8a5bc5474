-- Every line of the three feeds, headers aside, split into fields; null where the quoting is broken.
SELECT feed, file_name, line_no,
       CASE WHEN feed = 'ml1_movies' THEN string_split(raw_line, '::')
            WHEN regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",][^,]*|),)*')
            THEN [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
                  FOR field IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)]
       END AS fields
FROM landing_lines
WHERE feed = 'ml1_movies' OR line_no <> 1
