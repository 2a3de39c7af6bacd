-- uses: json_records
WITH runs AS (
    SELECT run_date, responses, coalesce(records, 0) AS records
    FROM (SELECT run_date, count(*) AS responses FROM poverty_responses GROUP BY run_date)
    LEFT JOIN (SELECT run_date, count(*) AS records FROM json_records GROUP BY run_date) USING (run_date)
)
SELECT runs.*, CASE WHEN runs.records > 0 THEN 'replaced' ELSE 'kept' END AS action,
       coalesce(held.records, 0) AS table_rows, held.run_date AS table_run_date
FROM runs ASOF LEFT JOIN (SELECT * FROM runs WHERE records > 0) held ON runs.run_date >= held.run_date
