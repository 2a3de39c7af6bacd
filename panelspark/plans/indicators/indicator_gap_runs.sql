-- uses: observations, expected_cells
WITH missing AS (
    SELECT *, year - row_number() OVER (PARTITION BY country_code, indicator ORDER BY year) AS run
    FROM expected_cells ANTI JOIN observations USING (country_code, indicator, year)
)
SELECT country_code, indicator, min(year) AS first_year, max(year) AS last_year, count(*)::INTEGER AS gap_years,
       CASE WHEN count(*) = 15 THEN 'never' WHEN min(year) = 2010 THEN 'leading'
            WHEN max(year) = 2024 THEN 'trailing' ELSE 'inner' END AS kind
FROM missing
GROUP BY country_code, indicator, run
