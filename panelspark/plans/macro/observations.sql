-- uses: agreed_values
SELECT * FROM agreed_values
WHERE value IS NOT NULL AND country_code IN (SELECT country_code FROM countries)
