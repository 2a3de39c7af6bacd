-- uses: dated_records
WITH maxima AS (
    SELECT country_code, year, count(*) AS records, max(mpi_score) AS mpi_score,
           max(poverty_headcount_pct) AS poverty_headcount_pct, max(deprivation_intensity) AS deprivation_intensity
    FROM dated_records GROUP BY country_code, year
)
SELECT maxima.*, count(dated_records.response_id) > 0 AS from_one_record
FROM maxima LEFT JOIN dated_records USING (country_code, year, mpi_score, poverty_headcount_pct, deprivation_intensity)
GROUP BY ALL
