WITH cells AS (
    SELECT *, unnest([4, 6]) AS ip_version, unnest([ipv4, ipv6]) AS cell FROM exchange_presence
), items AS (
    SELECT *, unnest(string_split(regexp_replace(cell, '<[^>]*>', '', 'g'), ',')) AS item FROM cells
), counted AS (
    SELECT asn, snapshot_date, coalesce(exchange_name, '') AS exchange_name, ip_version,
           lower(regexp_replace(item, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS address, count(*) AS n_listed
    FROM items
    GROUP BY ALL
)
SELECT *,
       CASE WHEN ip_version = 4 THEN regexp_full_match(address || '.', '((25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){4}')
            WHEN contains(address, '::')
            THEN regexp_full_match(address, '(([0-9a-f]{1,4}:)+|:)((:[0-9a-f]{1,4})+|:)')
                 AND len(regexp_extract_all(address, '[0-9a-f]+')) <= 7
            ELSE regexp_full_match(address || ':', '([0-9a-f]{1,4}:){8}')
       END AS well_formed
FROM counted
WHERE address <> ''
