-- Each event once, in its latest version.
SELECT *, date_trunc('month', event_date)::DATE AS month_start,
       updated_at > min(updated_at) OVER (PARTITION BY event_id) AS is_corrected
FROM conflict_events
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY updated_at DESC) = 1
