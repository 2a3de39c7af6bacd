-- uses: macro_panel_load, food_panel_load, poverty_records_load
SELECT 'macro_panel' AS target, 'replaced' AS action, (SELECT count(*) FROM macro_records) AS rows_read,
       count(*) AS rows_stored, count(DISTINCT country_code) AS country_count
FROM macro_panel_load
UNION ALL
SELECT 'food_panel', 'replaced', (SELECT count(*) FROM food_rows), count(*), count(DISTINCT country_code)
FROM food_panel_load
UNION ALL
SELECT 'poverty_records', CASE WHEN count(*) > 0 THEN 'replaced' ELSE 'kept' END,
       (SELECT count(*) FROM poverty_responses), count(*), count(DISTINCT country_code)
FROM poverty_records_load
UNION ALL
SELECT 'master_view', 'replaced', count(*), count(*), count(DISTINCT country_code)
FROM macro_panel_load
