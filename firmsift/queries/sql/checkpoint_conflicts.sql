WITH held AS (
    SELECT entries.*, file_path
    FROM {{checkpoint_entries}} AS entries JOIN checkpoint_files USING (checkpoint_id)
    QUALIFY row_number() OVER (PARTITION BY mst, file_path ORDER BY entries.saved_at DESC, checkpoint_id DESC) = 1
    UNION ALL BY NAME
    SELECT mst, status, coalesce(industry, '') AS industry, coalesce(industry_codes, '') AS industry_codes
    FROM lookup_store
)
SELECT
    mst,
    count(file_path) AS n_workers,
    count(DISTINCT (status, industry, industry_codes)) AS n_results,
    max(status) FILTER (file_path IS NULL) AS stored_status,
    first(status ORDER BY saved_at DESC NULLS LAST, checkpoint_id DESC) AS winning_status,
    first(file_path ORDER BY saved_at DESC NULLS LAST, checkpoint_id DESC) AS winning_file,
    bool_or(status = 'ok') AND winning_status != 'ok' AS loses_result
FROM held
GROUP BY mst
HAVING n_results > 1
