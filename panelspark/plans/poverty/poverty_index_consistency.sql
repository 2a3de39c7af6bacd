-- uses: typed_records
SELECT response_id, record_index, country_code, mpi_score,
       poverty_headcount_pct * deprivation_intensity / 10000 AS expected_score,
       CASE WHEN mpi_score IS NULL OR expected_score IS NULL THEN 'missing'
            WHEN mpi_score NOT BETWEEN 0 AND 1 OR poverty_headcount_pct NOT BETWEEN 0 AND 100
                 OR deprivation_intensity NOT BETWEEN 0 AND 100 THEN 'range'
            WHEN abs(mpi_score - expected_score) > 0.005 THEN 'mismatch' END AS reason
FROM typed_records
WHERE reason IS NOT NULL
