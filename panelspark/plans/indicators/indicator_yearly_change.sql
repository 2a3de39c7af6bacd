-- uses: valid_observations
SELECT country_code, indicator, year, lag(year) OVER series AS previous_year, value,
       (value - lag(value) OVER series) / (year - previous_year) AS yearly_change,
       CASE WHEN value > 0 AND lag(value) OVER series > 0
            THEN pow(value / lag(value) OVER series, 1 / (year - previous_year)) END AS growth_factor,
       avg(value) OVER (series RANGE 2 PRECEDING) AS three_year_mean
FROM valid_observations
WINDOW series AS (PARTITION BY country_code, indicator ORDER BY year)
