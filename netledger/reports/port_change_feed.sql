WITH sightings AS (
    SELECT row_id, asn, snapshot_date AS seen_on,
           coalesce(regexp_replace(exchange_name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS exchange_name,
           coalesce(regexp_replace(ipaddr4, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS ipaddr4,
           coalesce(regexp_replace(ipaddr6, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS ipaddr6,
           coalesce(regexp_replace(speed, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS speed
    FROM public_peering
), ports AS (
    SELECT asn, seen_on, exchange_name, ipaddr4, ipaddr6, arg_min(speed, row_id) AS speed FROM sightings GROUP BY ALL
), steps AS (
    SELECT *, lag(snapshot_date) OVER (PARTITION BY asn ORDER BY snapshot_date) AS previous_date
    FROM (SELECT DISTINCT asn, snapshot_date FROM public_peering)
    QUALIFY previous_date IS NOT NULL
)
SELECT asn, snapshot_date, exchange_name, ipaddr4, ipaddr6, previous_date,
       CASE WHEN earlier.speed IS NULL THEN 'added' WHEN later.speed IS NULL THEN 'removed' ELSE 'speed_changed' END
           AS change_type,
       earlier.speed AS old_speed, later.speed AS new_speed
FROM (SELECT * FROM steps JOIN ports USING (asn) WHERE seen_on = previous_date) earlier
FULL JOIN (SELECT * FROM steps JOIN ports USING (asn) WHERE seen_on = snapshot_date) later
    USING (asn, snapshot_date, previous_date, exchange_name, ipaddr4, ipaddr6)
WHERE earlier.speed IS DISTINCT FROM later.speed
