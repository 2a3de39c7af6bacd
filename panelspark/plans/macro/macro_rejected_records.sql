SELECT series, economy, time_label, obs_value,
       CASE WHEN NOT regexp_full_match(time_label, 'YR[0-9]{4}') THEN 'bad_time'
            WHEN series NOT IN (SELECT series FROM series_catalog) THEN 'unknown_series'
            WHEN economy NOT IN (SELECT country_code FROM countries)
                 AND economy NOT IN ('LCN', 'LIC', 'LMC', 'SAS', 'SSF', 'WLD') THEN 'unknown_economy'
            WHEN time_label NOT BETWEEN 'YR2010' AND 'YR2024' THEN 'year_out_of_range'
            WHEN min(obs_value) OVER cell < max(obs_value) OVER cell THEN 'conflict' END AS reason
FROM macro_records
WINDOW cell AS (PARTITION BY series, economy, time_label)
QUALIFY reason IS NOT NULL
