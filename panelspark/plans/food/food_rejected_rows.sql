-- uses: food_lines
SELECT line_no, area, item, year_label,
       CASE WHEN area IS NULL THEN 'no_area' WHEN item IS NULL THEN 'no_item'
            WHEN year_label IS NULL THEN 'no_year' WHEN year IS NULL THEN 'bad_year' END AS reason
FROM food_lines
WHERE reason IS NOT NULL
