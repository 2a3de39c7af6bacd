-- uses: food_lines
SELECT country_code, year, item, line_no, value_text, number AS value
FROM food_lines JOIN countries ON area = area_name
WHERE item IS NOT NULL AND value_text IS NOT NULL AND year IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY country_code, year, item ORDER BY line_no) = 1
