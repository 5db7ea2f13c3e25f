WITH searches AS (
    SELECT DISTINCT
        fetch_id,
        mst,
        '[^">\t-\r\x{85}\pZ]*' AS filler,
        regexp_extract_all(html, '(?i)/ma-so-thue/' || filler || regexp_escape(mst) || filler || '\.html') AS paths
    FROM portal_fetches
    WHERE stage = 'search'
),
links AS (
    SELECT fetch_id, CAST(generate_subscripts(paths, 1) AS INTEGER) AS link_no, mst, unnest(paths) AS path
    FROM searches
)
SELECT *, ends_with(lower(path), lower('-mst-' || mst || '.html')) AS strict
FROM links
