WITH audited AS (
    SELECT
        row_id,
        CASE
            WHEN mst IS NULL THEN 'missing'
            WHEN regexp_full_match(mst, '\d{10}(-\d{3})?') THEN 'intact'
            WHEN regexp_full_match(mst, '\d{1,10}(\.0)?') THEN 'repaired'
            ELSE 'malformed'
        END AS state,
        CASE state WHEN 'intact' THEN mst WHEN 'repaired' THEN lpad(split_part(mst, '.', 1), 10, '0') END AS code
    FROM {{cleaned_company_rows}}
)
SELECT row_id, state, code AS mst, lookup_store.mst IS NOT NULL AS in_store
FROM audited
LEFT JOIN lookup_store ON lookup_store.mst = code
