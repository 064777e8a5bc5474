-- uses: gap_by_cell
SELECT decade, gaps[1] AS gap_q1, gaps[2] AS gap_q2, gaps[3] AS gap_q3, gaps[4] AS gap_q4
FROM (SELECT decade, map_from_entries(list((quartile, mean_gap))) AS gaps FROM gap_by_cell GROUP BY decade)
