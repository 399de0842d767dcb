WITH listings AS (
    SELECT DISTINCT asn, ip_version, peer
    FROM (SELECT * FROM peers QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY asn))
    WHERE peer NOT IN ('', asn)
), lists AS (
    SELECT asn AS peer, ip_version, list(peer) AS its_peers FROM listings GROUP BY asn, ip_version
)
SELECT asn, ip_version, count(*) AS n_peers, count(its_peers) AS n_checkable,
       count(*) FILTER (list_contains(its_peers, asn)) AS n_mutual,
       n_mutual / nullif(n_checkable, 0) AS mutual_share
FROM listings LEFT JOIN lists USING (peer, ip_version)
GROUP BY asn, ip_version
