WITH counts AS (
    SELECT asn, site, snapshot_date, unnest([4, 6]) AS ip_version, unnest([ipv4_prefixes, ipv6_prefixes]) AS written
    FROM prefix_counts
), readings AS (
    SELECT asn, site, ip_version, snapshot_date, max(TRY_CAST(digits AS INTEGER)) AS reading
    FROM (SELECT *, regexp_replace(written, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS digits FROM counts)
    WHERE regexp_full_match(digits, '[0-9]{1,9}')
    GROUP BY ALL
)
SELECT asn, site, ip_version, snapshot_date, lag(snapshot_date) OVER series AS previous_date,
       lag(reading) OVER series AS old_count, reading AS new_count
FROM readings
WINDOW series AS (PARTITION BY asn, site, ip_version ORDER BY snapshot_date)
QUALIFY old_count <> new_count
