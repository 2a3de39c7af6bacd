-- uses: winning_revisions
SELECT series, economy, time_label, obs_value FROM winning_revisions WHERE NOT is_deleted
UNION ALL
SELECT series, economy, time_label, obs_value
FROM macro_records ANTI JOIN winning_revisions USING (series, economy, time_label)
