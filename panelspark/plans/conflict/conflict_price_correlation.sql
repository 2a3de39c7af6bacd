-- uses: national_changes, current_events
WITH counts AS (
    SELECT country_code, month_start, count(*) AS event_count FROM current_events GROUP BY ALL
), paired AS (
    SELECT lagged.country_code, lag_months, change, coalesce(event_count, 0) AS event_count
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS lag_months FROM national_changes) lagged
    LEFT JOIN counts ON counts.country_code = lagged.country_code
        AND counts.month_start = lagged.month_start - to_months(lag_months)
)
SELECT country_code, lag_months, count(*) AS months,
       CASE WHEN count(*) >= 12 AND max(change) - min(change) > 1e-14 AND min(event_count) < max(event_count)
            THEN corr(change, event_count) END AS correlation
FROM paired
GROUP BY country_code, lag_months
