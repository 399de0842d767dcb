WITH landed AS (
    SELECT 'registry' AS site, * FROM registry_pages
    UNION ALL
    SELECT 'routing' AS site, * FROM routing_pages
)
SELECT site, date_trunc('hour', fetched_at AT TIME ZONE 'UTC') AS hour_start, count(*) AS n_pages,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS n_failed,
       count(*) FILTER (http_status = 429) AS n_throttled,
       count(*) FILTER (landed_at > fetched_at + INTERVAL 1 HOUR) AS n_late,
       coalesce(sum(strlen(html)), 0)::BIGINT AS total_bytes
FROM landed
GROUP BY ALL
