-- uses: valid_observations, country_groups
WITH latest AS (
    SELECT country_code, indicator, max(year) AS data_year, arg_max(value, year) AS level FROM valid_observations
    WHERE indicator IN ('poverty_ratio', 'child_stunting_pct', 'undernourishment_prev_pct')
    GROUP BY country_code, indicator
    QUALIFY count(*) OVER (PARTITION BY country_code) = 3
), scored AS (
    SELECT *, rank() OVER (PARTITION BY indicator ORDER BY level) - 1 AS points FROM latest
)
SELECT region, (row_number() OVER (PARTITION BY region ORDER BY sum(points) DESC, country_code))::INTEGER AS position,
       country_code, sum(points)::BIGINT AS need_points, min(data_year) AS oldest_data_year
FROM scored JOIN country_groups USING (country_code)
GROUP BY region, country_code
QUALIFY position <= 20
