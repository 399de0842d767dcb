WITH listed AS (
    SELECT 'exchange' AS kind, exchange_name AS name, asn, snapshot_date FROM public_peering
    UNION ALL SELECT 'facility', facility, asn, snapshot_date FROM private_peering
    UNION ALL SELECT 'neighbour', peer, asn, snapshot_date FROM peers
), latest AS (
    SELECT DISTINCT kind, name, asn FROM listed QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY kind, asn)
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY kind, asn) AS n_listed FROM latest WHERE name <> '' AND name <> asn
)
SELECT kind, name, count(*) AS n_networks, count(*) FILTER (n_listed = 1) AS n_cut_off,
       n_cut_off / n_networks AS cut_off_share
FROM counted
GROUP BY kind, name
