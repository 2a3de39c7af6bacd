-- uses: food_all_items_panel
WITH wide AS (
    PIVOT food_all_items_panel ON item IN (
        'Average dietary energy supply adequacy (percent) (3-year average)' AS energy,
        'Prevalence of moderate or severe food insecurity in the total population (percent) (3-year average)'
            AS insecurity,
        'Prevalence of undernourishment (percent) (3-year average)' AS undernourishment)
    USING max(value_text) GROUP BY country_code, year
)
SELECT country_code, year,
       energy AS average_dietary_energy_supply_adequacy_percent_3_year_average,
       insecurity AS prevalence_of_moderate_or_severe_food_insecurity_in_the_total_population_percent_3_year_average,
       undernourishment AS prevalence_of_undernourishment_percent_3_year_average
FROM wide
WHERE coalesce(energy, insecurity, undernourishment) IS NOT NULL
