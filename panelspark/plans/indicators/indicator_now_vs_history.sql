-- uses: valid_observations
WITH series AS (
    SELECT country_code, indicator, higher_is_worse,
           list(year ORDER BY year DESC) AS years, list(value ORDER BY year DESC) AS levels
    FROM valid_observations GROUP BY ALL
)
SELECT country_code, indicator, years[1] AS latest_year, years[2] AS previous_year,
       levels[1] AS latest_value, levels[2] AS previous_value, list_avg(levels[2:]) AS history_mean,
       (levels[1] - levels[2]) / (years[1] - years[2]) AS yearly_change,
       CASE WHEN levels[1] = levels[2] THEN 'same'
            WHEN levels[1] > levels[2]
                THEN CASE higher_is_worse WHEN true THEN 'worse' WHEN false THEN 'better' ELSE 'up' END
            WHEN levels[1] < levels[2]
                THEN CASE higher_is_worse WHEN true THEN 'better' WHEN false THEN 'worse' ELSE 'down' END
       END AS direction
FROM series
