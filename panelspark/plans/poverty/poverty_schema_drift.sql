-- uses: json_records
WITH expected AS (
    SELECT *,
           ['location_code', 'mpi', 'headcount_ratio', 'intensity_of_deprivation', 'reference_period_start'] AS loaded
    FROM json_records
), fields AS (
    SELECT *, unnest(list_distinct(json_keys(record) || loaded)) AS field_name FROM expected
), counts AS (
    SELECT run_date, field_name,
           CASE coalesce(json_type(record, '/' || replace(replace(field_name, '~', '~0'), '/', '~1')), 'ABSENT')
               WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
               WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'ABSENT' THEN 'absent' ELSE 'number'
           END AS json_type,
           count(*) AS records, list_contains(loaded, field_name) AS is_loaded
    FROM fields GROUP BY ALL
)
SELECT *, run_date = min(run_date) OVER (PARTITION BY field_name, json_type)
          AND run_date > min(run_date) OVER () AS is_new
FROM counts
