WITH cells AS (
    SELECT site || '_counts' AS dataset, snapshot_date, field, cell
    FROM prefix_counts UNPIVOT INCLUDE NULLS (cell FOR field IN (ipv4_prefixes, ipv6_prefixes, last_updated))
    WHERE site IN ('registry', 'routing')
    UNION ALL
    SELECT 'public_peering', snapshot_date, field, cell
    FROM public_peering UNPIVOT INCLUDE NULLS (cell FOR field IN (exchange_name, ipaddr4, ipaddr6, speed, url))
    UNION ALL
    SELECT 'private_peering', snapshot_date, field, cell
    FROM private_peering UNPIVOT INCLUDE NULLS (cell FOR field IN (facility, country, city, url))
    UNION ALL
    SELECT 'prefix_v' || ip_version, snapshot_date, field, cell
    FROM prefixes UNPIVOT INCLUDE NULLS (cell FOR field IN (prefix, description))
    WHERE ip_version IN (4, 6)
    UNION ALL
    SELECT 'peer_v' || ip_version, snapshot_date, field, cell
    FROM peers UNPIVOT INCLUDE NULLS (cell FOR field IN (description, other_version, peer))
    WHERE ip_version IN (4, 6)
    UNION ALL
    SELECT 'exchange_presence', snapshot_date, field, cell
    FROM exchange_presence UNPIVOT INCLUDE NULLS (cell FOR field IN (exchange_name, country_code, city, ipv4, ipv6))
), daily AS (
    SELECT dataset, field, snapshot_date, count(*) AS n_rows, count(*) FILTER (cell IS NULL) AS n_absent,
           count(*) FILTER (cell = '') AS n_empty, count(*) FILTER (cell <> '') / count(*) AS share
    FROM cells
    GROUP BY dataset, field, snapshot_date
)
SELECT *, lag(share) OVER (PARTITION BY dataset, field ORDER BY snapshot_date) AS previous_share,
       coalesce(share < previous_share * 0.9::DOUBLE, false) AS dropped
FROM daily
