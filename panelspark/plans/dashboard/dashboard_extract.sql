-- uses: master_view
SELECT country_code, country_name, year, metric, value,
       CASE metric WHEN 'poverty_ratio' THEN poverty_data_year
                   WHEN 'child_stunting_pct' THEN stunting_data_year END AS data_year
FROM master_view UNPIVOT (value FOR metric IN (
    poverty_ratio, child_stunting_pct, low_birthweight_pct, agri_employment_pct, energy_adequacy,
    fao_undernourishment_pct, food_insecurity_pct, mpi_headcount_pct, mpi_intensity, mpi_score))
