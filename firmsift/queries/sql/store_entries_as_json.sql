SELECT
    mst,
    CAST(json_object(
        'status', status, 'industry', coalesce(industry, ''), 'industry_codes', coalesce(industry_codes, '')
    ) AS VARCHAR) AS entry_json
FROM lookup_store
