WITH counts AS (
    SELECT asn, site, snapshot_date, unnest([4, 6]) AS ip_version, unnest([ipv4_prefixes, ipv6_prefixes]) AS written
    FROM prefix_counts
), readings AS (
    SELECT asn, site, ip_version, snapshot_date, max(TRY_CAST(digits AS INTEGER)) AS reading
    FROM (SELECT *, regexp_replace(written, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS digits FROM counts)
    WHERE regexp_full_match(digits, '[0-9]{1,9}')
    GROUP BY ALL
)
SELECT asn, site, ip_version, snapshot_date + carried AS series_date, arg_min(reading, carried) AS prefix_count,
       min(carried) AS days_carried
FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5, 6]) AS carried FROM readings)
WHERE series_date <= (SELECT max(snapshot_date) FROM prefix_counts)
GROUP BY ALL
