WITH snapshots AS (
    SELECT DISTINCT asn, ip_version, snapshot_date FROM prefixes
), listed AS (
    SELECT DISTINCT asn, ip_version, snapshot_date,
           lower(regexp_replace(prefix, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS prefix
    FROM prefixes
), unlisted AS (
    SELECT asn, ip_version, snapshots.snapshot_date, prefix FROM snapshots JOIN listed USING (asn, ip_version)
    EXCEPT
    SELECT * FROM listed
)
SELECT l.asn, l.ip_version, l.prefix, min(l.snapshot_date) AS valid_from, max(l.snapshot_date) AS last_seen,
       u.snapshot_date AS valid_to, count(*) AS n_snapshots
FROM listed l ASOF LEFT JOIN unlisted u
    ON l.asn = u.asn AND l.ip_version = u.ip_version AND l.prefix = u.prefix AND l.snapshot_date < u.snapshot_date
WHERE l.prefix <> ''
GROUP BY ALL
