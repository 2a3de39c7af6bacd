-- uses: observations
WITH reached AS (
    SELECT country_code, indicator, value, year AS data_year, unnest(generate_series(year, 2024))::INTEGER AS shown_in
    FROM observations
)
SELECT country_code, indicator, shown_in AS year, arg_max(value, data_year) AS value, max(data_year) AS data_year,
       shown_in - max(data_year) AS age_years
FROM reached
GROUP BY country_code, indicator, shown_in
