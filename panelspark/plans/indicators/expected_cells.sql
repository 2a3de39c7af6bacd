-- Every tracked year of every indicator of every tracked country.
SELECT country_code, indicator, unnest(generate_series(2010, 2024))::INTEGER AS year
FROM (SELECT country_code, unnest((SELECT list(indicator) FROM series_catalog)) AS indicator FROM countries)
