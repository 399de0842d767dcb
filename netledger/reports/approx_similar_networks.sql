WITH listings AS (
    SELECT DISTINCT asn, peer
    FROM (SELECT * FROM peers QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY asn))
    WHERE peer <> ''
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY asn) AS n FROM listings QUALIFY n >= 5
)
SELECT a.asn AS asn_a, b.asn AS asn_b, count(*) AS n_shared, count(*) / (a.n + b.n - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.peer = b.peer AND a.asn < b.asn
GROUP BY a.asn, b.asn, a.n, b.n
HAVING 10 * count(*) >= 7 * (a.n + b.n - count(*))
