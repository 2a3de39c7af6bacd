WITH releases AS (
    SELECT *, CASE WHEN is_deleted THEN 'absent' ELSE coalesce((obs_value + 0)::VARCHAR, 'null') END AS state
    FROM macro_revisions
    QUALIFY row_number() OVER (PARTITION BY series, economy, time_label, published_at ORDER BY revision_id DESC) = 1
), changes AS (
    SELECT * FROM releases
    QUALIFY state != lag(state, 1, 'absent') OVER (PARTITION BY series, economy, time_label ORDER BY published_at)
)
SELECT series, economy, time_label, published_at AS valid_from,
       lead(published_at) OVER (PARTITION BY series, economy, time_label ORDER BY published_at) AS valid_to,
       obs_value, revision_id
FROM changes
QUALIFY NOT is_deleted
