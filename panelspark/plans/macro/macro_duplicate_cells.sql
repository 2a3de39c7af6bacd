SELECT series, economy, time_label, count(*) AS records, count(*) - count(obs_value) AS null_records,
       count(DISTINCT obs_value) AS distinct_values, min(obs_value) AS min_value, max(obs_value) AS max_value,
       CASE WHEN count(DISTINCT obs_value) > 1 THEN 'conflict' ELSE 'repeat' END AS kind
FROM macro_records
GROUP BY series, economy, time_label
HAVING count(*) > 1
