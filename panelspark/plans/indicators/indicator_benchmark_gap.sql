-- uses: agreed_values, observations, country_groups
WITH offers AS (
    SELECT *, unnest(generate_series(2010, 2024)) AS shown_in FROM agreed_values
    WHERE country_code IN ('LCN', 'SAS', 'SSF', 'WLD') AND value IS NOT NULL
), filled AS (
    SELECT country_code AS code, indicator, shown_in, arg_min(value, (year > shown_in, abs(year - shown_in))) AS level
    FROM offers GROUP BY ALL
)
SELECT country_code, own.indicator, year, region, value, regional.level AS region_value, world.level AS world_value,
       value - regional.level AS region_gap, value - world.level AS world_gap
FROM observations own JOIN country_groups USING (country_code)
LEFT JOIN filled regional ON regional.code = region AND regional.indicator = own.indicator AND regional.shown_in = year
LEFT JOIN filled world ON world.code = 'WLD' AND world.indicator = own.indicator AND world.shown_in = year
