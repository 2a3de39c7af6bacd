-- Each tracked cell of any economy, with the one value that its records agree on, or null.
SELECT economy AS country_code, indicator, TRY_CAST(substr(time_label, 3) AS INTEGER) AS year,
       CASE WHEN count(DISTINCT obs_value) = 1 THEN min(obs_value) END AS value,
       unit, min_valid, max_valid, higher_is_worse
FROM macro_records JOIN series_catalog USING (series)
WHERE regexp_full_match(time_label, 'YR20(1[0-9]|2[0-4])')
GROUP BY ALL
