-- uses: valid_observations
SELECT country_code, indicator, count(*)::INTEGER AS observations, min(year) AS first_year, max(year) AS last_year,
       regr_slope(value, year - 2024) AS slope, regr_intercept(value, year - 2024) AS fitted_2024,
       CASE WHEN min(value) < max(value) THEN pow(corr(value, year), 2) END AS r_squared
FROM valid_observations
GROUP BY country_code, indicator
HAVING count(*) >= 3
