-- uses: json_records
WITH fields AS (
    SELECT * EXCLUDE (record),
           CASE WHEN json_type(record, '$.location_code') NOT IN ('BOOLEAN', 'ARRAY', 'OBJECT')
                THEN record ->> 'location_code' END AS country_code,
           CASE WHEN json_type(record, '$.reference_period_start') NOT IN ('BOOLEAN', 'ARRAY', 'OBJECT')
                THEN record ->> 'reference_period_start' END AS report_year,
           TRY_CAST((record -> 'admin_level')::VARCHAR AS DOUBLE) AS admin_level,
           record ->> 'admin1_code' AS district_code,
           list_transform(
               json_extract_string(record, ['mpi', 'headcount_ratio', 'intensity_of_deprivation']),
               lambda metric: CASE
                   WHEN regexp_full_match(metric, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                        AND isfinite(TRY_CAST(trim(metric) AS DOUBLE)) THEN TRY_CAST(trim(metric) AS DOUBLE) END
           ) AS metrics
    FROM json_records
)
SELECT * EXCLUDE (metrics),
       metrics[1] AS mpi_score, metrics[2] AS poverty_headcount_pct, metrics[3] AS deprivation_intensity,
       CASE WHEN regexp_matches(report_year, '^[0-9]{4}') THEN TRY_CAST(left(report_year, 4) AS INTEGER) END AS year
FROM fields
