-- uses: valid_observations
SELECT year, a.indicator AS indicator_a, b.indicator AS indicator_b, count(*) AS country_count,
       CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value) THEN corr(a.value, b.value)
       END AS correlation
FROM valid_observations a JOIN valid_observations b USING (country_code, year)
WHERE a.indicator < b.indicator
GROUP BY year, a.indicator, b.indicator
HAVING count(*) >= 3
