-- uses: valid_observations
SELECT indicator, later.year - earlier.year AS age_years, count(*) AS pairs,
       avg(earlier.value - later.value) AS mean_error, avg(abs(earlier.value - later.value)) AS mean_abs_error,
       max(abs(earlier.value - later.value)) AS max_abs_error
FROM valid_observations earlier JOIN valid_observations later USING (country_code, indicator)
WHERE later.year > earlier.year
GROUP BY ALL
