-- uses: typed_records
SELECT country_code, mpi_score, poverty_headcount_pct, deprivation_intensity, report_year FROM typed_records
