-- uses: dashboard_extract, macro_panel_load, food_all_items_panel, dated_records
WITH origins AS (
    SELECT country_code, year, indicator AS metric, 'macro_records' AS source_table, series
    FROM macro_panel_load UNPIVOT (value FOR indicator IN (
        poverty_ratio, child_stunting_pct, low_birthweight_pct, agri_employment_pct))
    JOIN series_catalog USING (indicator)
    UNION ALL BY NAME
    SELECT country_code, year, 'food_rows' AS source_table, line_no, CASE item
        WHEN 'Average dietary energy supply adequacy (percent) (3-year average)' THEN 'energy_adequacy'
        WHEN 'Prevalence of moderate or severe food insecurity in the total population (percent) (3-year average)'
            THEN 'food_insecurity_pct'
        WHEN 'Prevalence of undernourishment (percent) (3-year average)' THEN 'fao_undernourishment_pct' END AS metric
    FROM food_all_items_panel WHERE value IS NOT NULL
    UNION ALL BY NAME
    SELECT country_code, year, metric, 'poverty_responses' AS source_table, response_id, record_index
    FROM dated_records UNPIVOT (value FOR metric IN (
        mpi_score, poverty_headcount_pct AS mpi_headcount_pct, deprivation_intensity AS mpi_intensity))
    QUALIFY row_number() OVER (
        PARTITION BY country_code, year, metric ORDER BY value DESC, response_id, record_index) = 1
)
SELECT shown.country_code, shown.metric, origins.year AS data_year, max(shown.year) AS last_year, value, source_table,
       series, line_no, response_id, record_index
FROM dashboard_extract shown ASOF JOIN (FROM origins SEMI JOIN macro_panel_load USING (country_code, year)) origins
    ON shown.country_code = origins.country_code AND shown.metric = origins.metric AND shown.year >= origins.year
GROUP BY ALL
