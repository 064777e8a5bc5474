-- The age band of each of the panel's age codes.
SELECT unnest([1, 18, 25, 35, 45, 50, 56]) AS age_code,
       unnest(['<18', '18-24', '25-34', '35-44', '45-49', '50-55', '56+']) AS age_band
