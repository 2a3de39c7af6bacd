-- uses: valid_observations, country_groups
WITH people AS (
    SELECT country_code, year, value AS weight FROM valid_observations
    WHERE indicator = 'total_population' AND value > 0
)
SELECT indicator, year, region, income_group, count(*) AS country_count, sum(weight) AS population,
       sum(value * weight) / sum(weight) AS weighted_mean
FROM valid_observations JOIN people USING (country_code, year) JOIN country_groups USING (country_code)
WHERE unit = 'percent'
GROUP BY indicator, year, CUBE (region, income_group)
