WITH trimmed AS (
    SELECT row_id, asn, snapshot_date, url,
           nullif(regexp_replace(exchange_name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS exchange_name,
           nullif(regexp_replace(ipaddr4, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS ipaddr4,
           nullif(regexp_replace(ipaddr6, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS ipaddr6,
           regexp_replace(speed, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS bare_speed,
           CASE WHEN regexp_full_match(bare_speed, '[0-9]{1,6}(\.[0-9]{1,3})?[MGT]')
                THEN floor(bare_speed[:-2]::DECIMAL(20, 3)
                           * CASE bare_speed[-1] WHEN 'M' THEN 1 WHEN 'G' THEN 1000 ELSE 1000000 END)::BIGINT
           END AS speed_mbps
    FROM public_peering
)
SELECT row_id, asn, snapshot_date, exchange_name,
       TRY_CAST(regexp_extract(url, '/ix/([0-9]{1,18})$', 1) AS BIGINT) AS exchange_id,
       ipaddr4,
       CASE WHEN regexp_full_match(ipaddr4 || '.', '((25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){4}')
            THEN split_part(ipaddr4, '.', 1)::BIGINT * 16777216 + split_part(ipaddr4, '.', 2)::BIGINT * 65536
                 + split_part(ipaddr4, '.', 3)::BIGINT * 256 + split_part(ipaddr4, '.', 4)::BIGINT
       END AS ipv4_number,
       lower(ipaddr6) AS ipaddr6,
       speed_mbps
FROM trimmed
