-- uses: macro_panel_load, food_panel_load, dated_records
SELECT country_code, year, macro IS NOT NULL AS in_macro, food IS NOT NULL AS in_food,
       coalesce(poverty, 0) AS poverty_rows,
       CASE WHEN macro AND food AND poverty > 0 THEN 'complete' WHEN macro THEN 'partial' ELSE 'dropped' END AS status
FROM (SELECT country_code, year, true AS macro FROM macro_panel_load)
FULL JOIN (SELECT country_code, year, true AS food FROM food_panel_load) USING (country_code, year)
FULL JOIN (SELECT country_code, year, count(*) AS poverty FROM dated_records GROUP BY ALL) USING (country_code, year)
