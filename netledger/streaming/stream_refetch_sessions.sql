WITH gaps AS (
    SELECT asn, fetched_at, http_status,
           fetched_at > lag(fetched_at) OVER (PARTITION BY asn ORDER BY fetched_at) + INTERVAL 30 MINUTES AS after_gap
    FROM registry_pages
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY asn ORDER BY fetched_at) AS session_no FROM gaps
)
SELECT asn, min(fetched_at) AT TIME ZONE 'UTC' AS first_fetch, max(fetched_at) AT TIME ZONE 'UTC' AS last_fetch,
       count(*) AS n_pages, count(*) FILTER (http_status IS DISTINCT FROM 200) AS n_failed
FROM numbered
GROUP BY asn, session_no
