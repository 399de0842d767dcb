WITH counts AS (
    SELECT asn, site, snapshot_date, unnest([4, 6]) AS ip_version, unnest([ipv4_prefixes, ipv6_prefixes]) AS written
    FROM prefix_counts
), readings AS (
    SELECT asn, site, ip_version, snapshot_date, max(TRY_CAST(digits AS INTEGER)) AS reading
    FROM (SELECT *, regexp_replace(written, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS digits FROM counts)
    WHERE regexp_full_match(digits, '[0-9]{1,9}')
    GROUP BY ALL
)
SELECT seen.asn, seen.ip_version, seen.snapshot_date, seen.reading AS observed, said.reading AS declared,
       said.snapshot_date AS declared_on,
       CASE WHEN declared IS NULL THEN 'undeclared' WHEN observed > declared THEN 'over' ELSE 'within' END AS status
FROM (SELECT * FROM readings WHERE site = 'routing') seen
ASOF LEFT JOIN (SELECT * FROM readings WHERE site = 'registry') said
    ON seen.asn = said.asn AND seen.ip_version = said.ip_version AND seen.snapshot_date >= said.snapshot_date
