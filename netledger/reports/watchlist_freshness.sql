WITH days AS (
    SELECT *, snapshot_date - lag(snapshot_date, 1, snapshot_date - 1) OVER in_order - 1 AS gap
    FROM (SELECT DISTINCT asn, site, snapshot_date FROM prefix_counts)
    WINDOW in_order AS (PARTITION BY asn, site ORDER BY snapshot_date)
)
SELECT asn, site, count(snapshot_date) AS n_dates, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
       max(gap)::INTEGER AS longest_gap_days,
       ((SELECT max(snapshot_date) FROM prefix_counts) - max(snapshot_date))::INTEGER AS days_behind
FROM (SELECT asn, unnest(['registry', 'routing']) AS site FROM networks) LEFT JOIN days USING (asn, site)
GROUP BY asn, site
