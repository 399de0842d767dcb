WITH listed AS (
    SELECT asn, 'public_peering' AS dataset, snapshot_date, [exchange_name, ipaddr4, ipaddr6, speed, url] AS cells
    FROM public_peering
    UNION ALL
    SELECT asn, 'private_peering', snapshot_date, [facility, country, city, url] FROM private_peering
    UNION ALL
    SELECT asn, 'prefix_v' || ip_version, snapshot_date, [prefix, description] FROM prefixes WHERE ip_version IN (4, 6)
    UNION ALL
    SELECT asn, 'peer_v' || ip_version, snapshot_date, [description, other_version, peer]
    FROM peers
    WHERE ip_version IN (4, 6)
    UNION ALL
    SELECT asn, 'exchange_presence', snapshot_date, [exchange_name, country_code, city, ipv4, ipv6]
    FROM exchange_presence
), trimmed AS (
    SELECT DISTINCT asn, dataset, snapshot_date,
           [coalesce(regexp_replace(cell, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), 'None') FOR cell IN cells]
               AS item
    FROM listed
), snapshots AS (
    SELECT asn, dataset, snapshot_date, list(item ORDER BY item) AS items FROM trimmed GROUP BY ALL
), steps AS (
    SELECT *, items <> lag(items) OVER (PARTITION BY asn, dataset ORDER BY snapshot_date) AS changed FROM snapshots
)
SELECT asn, dataset, count(*) AS n_snapshots, (max(snapshot_date) - min(snapshot_date))::INTEGER AS days_observed,
       count(*) FILTER (changed) AS n_changes, max(snapshot_date) FILTER (changed) AS last_change,
       least(greatest(days_observed // (2 * (n_changes + 1)), 1), 7)::INTEGER AS interval_days
FROM steps
GROUP BY asn, dataset
