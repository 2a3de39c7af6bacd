-- The revision in force for each cell.
SELECT * FROM macro_revisions
QUALIFY row_number() OVER (PARTITION BY series, economy, time_label ORDER BY published_at DESC, revision_id DESC) = 1
