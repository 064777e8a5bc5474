-- The lists inside each successful fetch, without null and empty values.
-- uses: last_successes
SELECT title_id, tmdb_id, list_filter(coalesce(COLUMNS(* EXCLUDE (title_id, tmdb_id)), []), lambda name: name <> '')
FROM (
    SELECT title_id, tmdb_id, response ->> '$.genres[*].name' AS genres,
           CASE WHEN json_array_length(response, '$.keywords.keywords') > 0
                THEN response ->> '$.keywords.keywords[*].name'
                ELSE response ->> '$.keywords.results[*].name' END AS keywords,
           response ->> '$.production_countries[*].iso_3166_1' AS countries,
           response ->> '$.production_countries[*].name' AS country_names,
           response ->> '$.production_companies[*].name' AS companies,
           response ->> '$.spoken_languages[*].iso_639_1' AS languages,
           [member ->> 'name' FOR member IN json_extract(response, '$.credits.crew[*]')
            IF (member ->> 'job') = 'Director'] AS directors,
           [member ->> 'name' FOR member IN json_extract(response, '$.credits.cast[*]')[:5]] AS lead_cast
    FROM last_successes
)
