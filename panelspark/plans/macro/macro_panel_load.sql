-- uses: rounded_values, macro_poverty_benchmarks
WITH own AS (
    PIVOT (SELECT country_code, year, indicator, value FROM rounded_values SEMI JOIN countries USING (country_code))
    ON indicator IN (
        'agri_employment_pct', 'agricultural_land_pct', 'basic_sanitation_access_pct', 'basic_water_access_pct',
        'child_stunting_pct', 'female_labor_participation', 'fertility_rate_total', 'low_birthweight_pct',
        'population_growth_annual_pct', 'poverty_ratio', 'primary_completion_rate', 'rural_population_pct',
        'total_population', 'undernourishment_prev_pct', 'women_parliament_pct')
    USING max(value) GROUP BY country_code, year
)
SELECT * FROM own LEFT JOIN macro_poverty_benchmarks USING (year)
