SELECT
    time_bucket(INTERVAL 1 HOUR, fetched_at) AS hour_start,
    count(*) AS n_fetches,
    count(*) FILTER (body IS NULL) AS n_failed,
    count(*) FILTER (http_status IN (403, 429, 503)) AS n_throttled,
    CAST(coalesce(sum(octet_length(body)), 0) AS BIGINT) AS n_bytes,
    n_failed / n_fetches AS failure_rate
FROM (SELECT DISTINCT * FROM detail_fetches)
GROUP BY hour_start
