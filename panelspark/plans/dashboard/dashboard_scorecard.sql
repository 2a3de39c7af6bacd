-- uses: master_view
SELECT country_code, country_name, year, poverty_ratio, child_stunting_pct, food_insecurity_pct,
       poverty_ratio * arg_max(total_population_millions, year) OVER country AS poor_millions,
       poverty_ratio - regional_poverty_avg AS region_gap, poverty_ratio - world_poverty_avg AS world_gap,
       (year - poverty_data_year)::INTEGER AS poverty_age, (year - stunting_data_year)::INTEGER AS stunting_age
FROM master_view
WINDOW country AS (PARTITION BY country_code)
QUALIFY year = max(year) OVER country
