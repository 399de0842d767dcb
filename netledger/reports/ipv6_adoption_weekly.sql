WITH weeks AS (
    SELECT asn, date_trunc('week', snapshot_date)::DATE AS week_start,
           list(DISTINCT ip_version ORDER BY ip_version) AS versions
    FROM prefixes
    WHERE ip_version IN (4, 6) AND prefix <> ''
    GROUP BY ALL
)
SELECT week_start, coalesce(net_type, 'unknown') AS net_type, count(*) AS n_networks,
       count(*) FILTER (versions = [4]) AS n_v4_only,
       count(*) FILTER (versions = [6]) AS n_v6_only,
       count(*) FILTER (versions = [4, 6]) AS n_dual,
       (n_v6_only + n_dual) / n_networks AS v6_share
FROM weeks LEFT JOIN networks USING (asn)
GROUP BY 1, 2
