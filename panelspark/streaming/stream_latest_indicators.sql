-- uses: macro_revision_upsert
SELECT country_code, indicator, TRY_CAST(substr(time_label, 3) AS INTEGER) AS data_year, obs_value AS value, revision_id
FROM macro_revision_upsert JOIN series_catalog USING (series) JOIN countries ON economy = country_code
WHERE obs_value IS NOT NULL AND regexp_full_match(time_label, 'YR20(1[0-9]|2[0-4])')
QUALIFY time_label = max(time_label) OVER (PARTITION BY country_code, indicator)
