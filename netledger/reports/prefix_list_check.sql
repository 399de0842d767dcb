WITH counts AS (
    SELECT asn, snapshot_date, unnest([4, 6]) AS ip_version, unnest([ipv4_prefixes, ipv6_prefixes]) AS written
    FROM prefix_counts
    WHERE site = 'routing'
), stated AS (
    SELECT asn, ip_version, snapshot_date, max(TRY_CAST(digits AS INTEGER)) AS n_stated
    FROM (SELECT *, regexp_replace(written, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS digits FROM counts)
    WHERE regexp_full_match(digits, '[0-9]{1,9}')
    GROUP BY ALL
), records AS (
    SELECT *, coalesce(lower(regexp_replace(prefix, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')), '') AS name
    FROM prefixes
), compared AS (
    SELECT asn, ip_version, snapshot_date, n_stated, count(DISTINCT nullif(name, '')) AS n_named,
           count(DISTINCT (prefix, description)) FILTER (name = '') AS n_unnamed
    FROM stated LEFT JOIN records USING (asn, ip_version, snapshot_date)
    GROUP BY ALL
)
SELECT asn, ip_version, snapshot_date, n_stated, n_named + n_unnamed AS n_stored, n_unnamed,
       CASE WHEN n_stored = 0 THEN 'missing' WHEN n_stored < n_stated THEN 'short' ELSE 'surplus' END AS status
FROM compared
WHERE n_stored < n_stated OR n_named > n_stated
