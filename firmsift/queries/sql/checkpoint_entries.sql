WITH objects AS MATERIALIZED (
    SELECT * FROM checkpoint_files WHERE CASE WHEN json_valid(content) THEN json_type(content) = 'OBJECT' END
)
SELECT
    checkpoint_id,
    entry.key AS mst,
    saved_at,
    coalesce(entry.value ->> 'status', '') AS status,
    coalesce(entry.value ->> 'industry', '') AS industry,
    coalesce(entry.value ->> 'industry_codes', '') AS industry_codes
FROM objects, json_each(content) AS entry
QUALIFY bool_and(entry.type = 'OBJECT') OVER (PARTITION BY checkpoint_id)
    AND row_number() OVER (PARTITION BY checkpoint_id, entry.key ORDER BY entry.id DESC) = 1
