-- uses: current_events
WITH RECURSIVE links AS (
    SELECT one.event_id AS source, other.event_id AS target
    FROM current_events one JOIN current_events other USING (country_code)
    WHERE abs(one.event_date - other.event_date) <= 3 AND 10 >= 2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians(one.latitude - other.latitude) / 2), 2)
        + cos(radians(one.latitude)) * cos(radians(other.latitude))
          * pow(sin(radians(one.longitude - other.longitude) / 2), 2))))
), reached AS (
    SELECT event_id, event_id AS origin FROM current_events
    UNION
    SELECT target, origin FROM reached JOIN links ON source = event_id WHERE origin < target
)
SELECT event_id, cluster_id, count(*) OVER episode AS cluster_size,
       min(event_date) OVER episode AS first_date, max(event_date) OVER episode AS last_date
FROM (SELECT event_id, min(origin) AS cluster_id FROM reached GROUP BY event_id) JOIN current_events USING (event_id)
WINDOW episode AS (PARTITION BY cluster_id)
