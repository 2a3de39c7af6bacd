-- uses: observations, food_all_items_panel
SELECT country_code, year, observations.value AS macro_value, value_text AS food_text, food.value AS food_value,
       food.value - observations.value AS difference
FROM observations JOIN food_all_items_panel food USING (country_code, year)
WHERE indicator = 'undernourishment_prev_pct' AND item = 'Prevalence of undernourishment (percent) (3-year average)'
