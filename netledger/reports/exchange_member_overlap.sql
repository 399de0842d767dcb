WITH members AS (
    SELECT DISTINCT exchange_name, asn
    FROM (SELECT * FROM public_peering QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY asn))
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY exchange_name) AS n FROM members
)
SELECT a.exchange_name AS exchange_a, b.exchange_name AS exchange_b, a.n AS n_a, b.n AS n_b, count(*) AS n_shared,
       count(*) / (a.n + b.n - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.asn = b.asn AND a.exchange_name < b.exchange_name
GROUP BY 1, 2, 3, 4
HAVING count(*) >= 2
