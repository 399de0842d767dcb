WITH sightings AS (
    SELECT row_id, asn, snapshot_date, url,
           coalesce(regexp_replace(exchange_name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS exchange_name,
           coalesce(regexp_replace(ipaddr4, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS ipaddr4,
           coalesce(regexp_replace(ipaddr6, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS ipaddr6,
           regexp_replace(speed, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS speed
    FROM public_peering
)
SELECT asn, exchange_name, ipaddr4, ipaddr6, min(snapshot_date) OVER port AS first_seen, snapshot_date AS last_seen,
       speed, url, snapshot_date = max(snapshot_date) OVER (PARTITION BY asn) AS active
FROM sightings
WINDOW port AS (PARTITION BY asn, exchange_name, ipaddr4, ipaddr6)
QUALIFY row_number() OVER (port ORDER BY snapshot_date DESC, row_id) = 1
