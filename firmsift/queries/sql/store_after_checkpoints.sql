WITH incoming AS (
    SELECT * FROM {{checkpoint_entries}}
    QUALIFY row_number() OVER (PARTITION BY mst ORDER BY saved_at DESC, checkpoint_id DESC) = 1
)
SELECT
    mst,
    coalesce(incoming.status, lookup_store.status, '') AS status,
    coalesce(incoming.industry, lookup_store.industry, '') AS industry,
    coalesce(incoming.industry_codes, lookup_store.industry_codes, '') AS industry_codes,
    checkpoint_id,
    saved_at
FROM lookup_store FULL JOIN incoming USING (mst)
