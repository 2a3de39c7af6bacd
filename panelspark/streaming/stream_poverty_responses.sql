-- uses: dated_records
SELECT country_code, year, max(mpi_score) AS mpi_score, max(poverty_headcount_pct) AS poverty_headcount_pct,
       max(deprivation_intensity) AS deprivation_intensity, count(*) AS records, max(fetched_at) AS last_fetched_at
FROM dated_records
GROUP BY country_code, year
