-- uses: valid_observations
WITH ranked AS (
    SELECT indicator, year, country_code, value,
           rank() OVER (league ORDER BY CASE WHEN higher_is_worse THEN -value ELSE value END) AS need_rank,
           count(*) OVER league AS ranked_countries
    FROM valid_observations WHERE higher_is_worse IS NOT NULL
    WINDOW league AS (PARTITION BY indicator, year)
)
SELECT * FROM ranked
LEFT JOIN (SELECT indicator, year + 1 AS year, country_code, need_rank AS previous_rank FROM ranked)
    USING (indicator, year, country_code)
