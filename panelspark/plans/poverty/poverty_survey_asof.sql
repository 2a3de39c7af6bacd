-- uses: dated_records
SELECT years.country_code, years.year::INTEGER AS year, national.year AS survey_year,
       mpi_score, poverty_headcount_pct, deprivation_intensity
FROM (SELECT country_code, unnest(generate_series(2010, 2024)) AS year FROM countries) years
LEFT JOIN (SELECT * FROM dated_records WHERE admin_level = 0 AND mpi_score IS NOT NULL) national
    ON national.country_code = years.country_code AND national.year <= years.year
QUALIFY row_number() OVER (
    PARTITION BY years.country_code, years.year
    ORDER BY national.year DESC, run_date DESC, response_id DESC, record_index DESC) = 1
