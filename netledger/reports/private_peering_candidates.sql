WITH presences AS (
    SELECT DISTINCT asn, url
    FROM (SELECT * FROM private_peering QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY asn))
), links AS (
    SELECT asn, peer AS candidate FROM peers UNION SELECT peer, asn FROM peers
), pairs AS (
    SELECT own.asn, other.asn AS candidate, count(*) AS n_shared, min(own.url) AS first_url
    FROM presences own JOIN presences other ON own.url = other.url AND own.asn <> other.asn
    GROUP BY ALL
)
SELECT asn, (row_number() OVER (PARTITION BY asn ORDER BY n_shared DESC, candidate))::INTEGER AS place,
       candidate, n_shared, first_url
FROM pairs ANTI JOIN links USING (asn, candidate)
QUALIFY place <= 5
