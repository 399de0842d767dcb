WITH registry AS (
    SELECT * FROM public_peering QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY asn)
), routing AS (
    SELECT * FROM exchange_presence QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY asn)
), items AS (
    SELECT asn, 'registry' AS site, unnest([4, 6]) AS ip_version, unnest([ipaddr4, ipaddr6]) AS item FROM registry
    UNION ALL
    SELECT asn, 'routing', ip_version, unnest(string_split(regexp_replace(cell, '<[^>]*>', '', 'g'), ','))
    FROM (SELECT asn, unnest([4, 6]) AS ip_version, unnest([ipv4, ipv6]) AS cell FROM routing)
)
SELECT asn, ip_version, lower(regexp_replace(item, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS address,
       CASE WHEN count(DISTINCT site) = 2 THEN 'both' ELSE min(site) || '_only' END AS status,
       registry_date, routing_date
FROM items
JOIN (SELECT DISTINCT asn, snapshot_date AS registry_date FROM registry) USING (asn)
JOIN (SELECT DISTINCT asn, snapshot_date AS routing_date FROM routing) USING (asn)
WHERE address <> ''
GROUP BY ALL
