WITH urls AS (
    SELECT
        detail_url,
        max({'fetched_at': fetched_at, 'fetch_id': fetch_id, 'n_bytes': octet_length(body)})
            FILTER (body IS NOT NULL) AS newest,
        count(DISTINCT fetch_id) AS n_fetches,
        count(DISTINCT fetch_id) FILTER (body IS NULL) AS n_failed
    FROM detail_fetches
    GROUP BY detail_url
)
SELECT detail_url, newest.fetch_id, newest.fetched_at, newest.n_bytes, n_fetches, n_failed
FROM urls
