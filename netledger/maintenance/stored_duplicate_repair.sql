SELECT row_id, asn, snapshot_date, facility, country, city, url, lower(content_key) AS content_key,
       count(*) OVER same_key - 1 AS n_removed
FROM private_peering
WINDOW same_key AS (PARTITION BY asn, snapshot_date, lower(content_key))
QUALIFY row_id = min(row_id) OVER same_key
