-- uses: macro_panel_load, food_all_items_panel, dated_records
WITH food AS (
    PIVOT food_all_items_panel ON item IN (
        'Average dietary energy supply adequacy (percent) (3-year average)' AS energy_adequacy,
        'Prevalence of moderate or severe food insecurity in the total population (percent) (3-year average)'
            AS food_insecurity_pct,
        'Prevalence of undernourishment (percent) (3-year average)' AS fao_undernourishment_pct)
    USING max(value) GROUP BY country_code, year
), poverty AS (
    SELECT country_code, year, max(poverty_headcount_pct) AS mpi_headcount_pct,
           max(deprivation_intensity) AS mpi_intensity, max(mpi_score) AS mpi_score
    FROM dated_records GROUP BY ALL
), staged AS (
    SELECT country_code, coalesce(display_name, country_code) AS country_name, year,
           total_population AS total_population_millions, population_growth_annual_pct AS population_growth_pct,
           rural_population_pct, fertility_rate_total AS fertility_rate,
           CASE benchmark_group WHEN 'SAS' THEN sas_poverty_avg WHEN 'LCN' THEN lcn_poverty_avg
                                ELSE ssf_poverty_avg END AS regional_poverty_avg,
           poverty_ratio, child_stunting_pct, low_birthweight_pct, agri_employment_pct,
           energy_adequacy, fao_undernourishment_pct, food_insecurity_pct, mpi_headcount_pct, mpi_intensity, mpi_score,
           poverty_ratio AS poverty_ratio_raw, child_stunting_pct AS child_stunting_pct_raw, mpi_score AS mpi_score_raw,
           world_poverty_avg, poverty_ratio_LIC AS low_income_poverty_avg,
           poverty_ratio_LMC AS lower_middle_income_poverty_avg
    FROM macro_panel_load JOIN countries USING (country_code)
    LEFT JOIN food USING (country_code, year) LEFT JOIN poverty USING (country_code, year)
), known AS (
    SELECT *, value::VARCHAR::DECIMAL(32, 16) AS exact
    FROM (UNPIVOT staged ON COLUMNS(* EXCLUDE (country_code, country_name, year)) INTO NAME measure VALUE value)
), shown AS (
    SELECT country_code, year, measure,
           CASE WHEN measure = 'total_population_millions' THEN round(exact * 0.000001, 2)::VARCHAR
                WHEN measure = 'fertility_rate' THEN round(exact, 2)::VARCHAR
                WHEN measure LIKE 'mpi_score%' THEN round(exact, 3)::VARCHAR
                ELSE round(exact * 0.01, 4)::VARCHAR END::DOUBLE AS value,
           NOT regexp_matches(measure, 'population|fertility|_raw$|_avg$') AS is_carried
    FROM known
), current AS (
    SELECT staged.country_code, staged.year, measure, arg_max(value, shown.year) AS value, max(shown.year) AS data_year
    FROM staged JOIN shown ON shown.country_code = staged.country_code
        AND (shown.year = staged.year OR (is_carried AND shown.year < staged.year))
    GROUP BY ALL
), measures AS (
    PIVOT current ON measure IN (
        'total_population_millions', 'population_growth_pct', 'rural_population_pct', 'fertility_rate',
        'regional_poverty_avg', 'poverty_ratio', 'child_stunting_pct', 'low_birthweight_pct', 'agri_employment_pct',
        'energy_adequacy', 'fao_undernourishment_pct', 'food_insecurity_pct', 'mpi_headcount_pct', 'mpi_intensity',
        'mpi_score', 'poverty_ratio_raw', 'child_stunting_pct_raw', 'mpi_score_raw', 'world_poverty_avg',
        'low_income_poverty_avg', 'lower_middle_income_poverty_avg')
    USING max(value) GROUP BY country_code, year
), origins AS (
    PIVOT current ON measure IN ('poverty_ratio' AS poverty_data_year, 'child_stunting_pct' AS stunting_data_year)
    USING max(data_year::BIGINT) GROUP BY country_code, year
)
SELECT * FROM (SELECT country_code, country_name, year FROM staged)
LEFT JOIN measures USING (country_code, year) LEFT JOIN origins USING (country_code, year)
