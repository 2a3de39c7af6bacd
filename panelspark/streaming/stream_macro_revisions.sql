-- uses: winning_revisions
SELECT series, economy, time_label, revision_id, published_at, is_deleted,
       CASE WHEN NOT is_deleted THEN obs_value END AS obs_value, revisions
FROM winning_revisions
JOIN (SELECT series, economy, time_label, count(DISTINCT revision_id) AS revisions FROM macro_revisions GROUP BY ALL)
    USING (series, economy, time_label)
