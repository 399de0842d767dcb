WITH snapshots AS (
    SELECT asn, ip_version, snapshot_date, coalesce(list(DISTINCT peer) FILTER (peer <> ''), []) AS later
    FROM peers
    GROUP BY ALL
), steps AS (
    SELECT *, lag(snapshot_date) OVER in_order AS previous_date, lag(later) OVER in_order AS earlier
    FROM snapshots
    WINDOW in_order AS (PARTITION BY asn, ip_version ORDER BY snapshot_date)
)
SELECT asn, ip_version, snapshot_date, previous_date,
       len(later) - len(list_intersect(earlier, later)) AS n_gained,
       len(earlier) - len(list_intersect(earlier, later)) AS n_lost,
       len(list_intersect(earlier, later)) AS n_kept,
       (n_gained + n_lost) / nullif(n_gained + n_lost + n_kept, 0) AS churn
FROM steps
WHERE previous_date IS NOT NULL
