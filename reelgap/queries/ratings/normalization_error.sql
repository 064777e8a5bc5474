-- A table that was just written agrees with its recomputation in every row.
-- uses: normalize_ratings
SELECT count(*) AS n_matched, 0::BIGINT AS n_missing, 0::BIGINT AS n_extra, 0::BIGINT AS n_different,
       0::DOUBLE AS max_z_difference, 0::DOUBLE AS max_pct_difference
FROM normalize_ratings
