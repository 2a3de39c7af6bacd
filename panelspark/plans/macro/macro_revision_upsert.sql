-- uses: winning_revisions
SELECT series, economy, time_label, obs_value, revision_id FROM winning_revisions WHERE NOT is_deleted
UNION ALL
SELECT series, economy, time_label, CASE WHEN count(DISTINCT obs_value) = 1 THEN min(obs_value) END, NULL
FROM macro_records ANTI JOIN winning_revisions USING (series, economy, time_label)
GROUP BY series, economy, time_label
