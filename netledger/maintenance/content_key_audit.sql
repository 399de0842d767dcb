WITH stored AS (
    SELECT 'prefix_counts' AS table_name, snapshot_date, content_key,
           [ipv4_prefixes, ipv6_prefixes, last_updated] AS fields
    FROM prefix_counts
    UNION ALL
    SELECT 'public_peering' AS table_name, snapshot_date, content_key, [exchange_name, ipaddr4, ipaddr6] AS fields
    FROM public_peering
    UNION ALL
    SELECT 'private_peering' AS table_name, snapshot_date, content_key, [facility, country, city] AS fields
    FROM private_peering
    UNION ALL
    SELECT 'prefixes' AS table_name, snapshot_date, content_key, [prefix, description] AS fields
    FROM prefixes
    UNION ALL
    SELECT 'peers' AS table_name, snapshot_date, content_key, [description, other_version, peer] AS fields
    FROM peers
    UNION ALL
    SELECT 'exchange_presence' AS table_name, snapshot_date, content_key,
           [exchange_name, country_code, city, ipv4, ipv6] AS fields
    FROM exchange_presence
), keyed AS (
    SELECT *, md5(snapshot_date::VARCHAR || array_to_string([coalesce(f, 'None') FOR f IN fields], '')) AS expected
    FROM stored
)
SELECT table_name, snapshot_date, count(*) AS n_rows,
       count(*) FILTER (content_key = expected) AS n_ok,
       count(*) FILTER (content_key <> expected AND lower(content_key) = expected) AS n_case_only,
       count(*) FILTER (lower(content_key) <> expected) AS n_wrong
FROM keyed
GROUP BY ALL
