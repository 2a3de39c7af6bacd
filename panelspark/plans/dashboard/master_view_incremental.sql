-- uses: master_view, corrected_view
WITH sides AS (
    SELECT country_code, year, was.fields AS old_fields, becomes.fields AS new_fields,
           was.poverty_ratio AS old_poverty_ratio, becomes.poverty_ratio AS new_poverty_ratio
    FROM (SELECT *, to_json(master_view) AS fields FROM master_view) was
    FULL JOIN (SELECT *, to_json(corrected_view) AS fields FROM corrected_view) becomes USING (country_code, year)
)
SELECT country_code, year,
       CASE WHEN old_fields IS NULL THEN 'insert' WHEN new_fields IS NULL THEN 'delete'
            ELSE 'update' END AS change_kind,
       CASE WHEN change_kind = 'update' THEN array_to_string(list_sort(list_filter(
           json_keys(old_fields), lambda name: (old_fields ->> name) IS DISTINCT FROM (new_fields ->> name))), ',')
       END AS changed_columns,
       old_poverty_ratio, new_poverty_ratio
FROM sides
WHERE old_fields IS DISTINCT FROM new_fields
