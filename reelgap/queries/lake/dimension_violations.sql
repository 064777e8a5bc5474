-- Violations of the checks on titles, countries, bridge and metadata.
-- uses: attach_countries
SELECT unnest([1, 2, 3, 4, 5, 6]) AS check_no, unnest([
           (count(*) < 15000)::BIGINT,
           count(*) - count(DISTINCT title_id),
           count(*) FILTER (year < greatest(1930, decade) OR year > least(2023, decade + 9)),
           count(*) FILTER ((popularity_pct BETWEEN 0 AND 1) IS NOT TRUE),
           count(*) FILTER (if(sole_country IS NULL, n_countries = 1, n_countries <> 1)),
           count(*) FILTER (n_countries <> len(listed) OR has_us <> list_contains(listed, 'US'))]) AS violations
FROM (SELECT *, ARRAY(SELECT country FROM title_countries c WHERE c.title_id = t.title_id) AS listed
      FROM attach_countries t)
UNION ALL SELECT 7, count(*) FROM (FROM title_countries EXCEPT ALL SELECT DISTINCT * FROM title_countries)
UNION ALL SELECT 8, count(*) FILTER (n <> 2)
          FROM (SELECT count(*) AS n FROM (FROM attach_countries UNION ALL BY NAME FROM validate_id_bridge)
                GROUP BY title_id)
UNION ALL SELECT 9, count(*) FROM validate_id_bridge
          WHERE match_method NOT SIMILAR TO 'both|primary|secondary|none|unvalidated|arbitrated|found|corrected'
UNION ALL SELECT unnest([10, 11]), unnest([
                     count(*) FILTER (imdb_id <> title_id) + count(*) - count(DISTINCT title_id),
                     count(*) FILTER (class_br NOT SIMILAR TO 'L|1[02468]')])
          FROM validated_metadata
