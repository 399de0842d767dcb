WITH stored AS (
    SELECT asn, snapshot_date, content_key, 'ports' AS kind FROM public_peering
    UNION SELECT asn, snapshot_date, content_key, 'facilities' FROM private_peering
    UNION SELECT asn, snapshot_date, content_key, 'prefixes_v' || ip_version FROM prefixes
    UNION SELECT asn, snapshot_date, content_key, 'peers_v' || ip_version FROM peers
    UNION SELECT asn, snapshot_date, content_key, 'exchanges' FROM exchange_presence
)
SELECT asn, snapshot_date, net_name, net_type,
       count(*) FILTER (kind = 'ports') AS n_ports,
       count(*) FILTER (kind = 'facilities') AS n_facilities,
       count(*) FILTER (kind = 'prefixes_v4') AS n_prefixes_v4,
       count(*) FILTER (kind = 'prefixes_v6') AS n_prefixes_v6,
       count(*) FILTER (kind = 'peers_v4') AS n_peers_v4,
       count(*) FILTER (kind = 'peers_v6') AS n_peers_v6,
       count(*) FILTER (kind = 'exchanges') AS n_exchanges
FROM stored LEFT JOIN networks USING (asn)
GROUP BY ALL
