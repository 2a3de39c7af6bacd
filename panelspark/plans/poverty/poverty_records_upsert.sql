-- uses: typed_records
SELECT requested_code, page_no, run_date,
       country_code, mpi_score, poverty_headcount_pct, deprivation_intensity, report_year
FROM typed_records
QUALIFY rank() OVER (PARTITION BY requested_code, page_no ORDER BY run_date DESC, response_id DESC) = 1
