SELECT md5(concat_ws('|', asn, snapshot_date::VARCHAR,
                     coalesce(regexp_replace(exchange_name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), 'None'),
                     coalesce(regexp_replace(ipaddr4, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), 'None'),
                     coalesce(regexp_replace(ipaddr6, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), 'None'))) AS new_key,
       min(row_id) AS row_id,
       arg_min(asn, row_id) AS asn,
       arg_min(snapshot_date, row_id) AS snapshot_date,
       arg_min(content_key, row_id) AS old_key,
       count(*) AS n_rows,
       count(DISTINCT content_key) AS n_old_keys
FROM public_peering
GROUP BY 1
