WITH ports AS (
    SELECT *, regexp_replace(speed, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS bare_speed,
           CASE WHEN regexp_full_match(bare_speed, '[0-9]{1,6}(\.[0-9]{1,3})?[MGT]')
                THEN floor(bare_speed[:-2]::DECIMAL(20, 3)
                           * CASE bare_speed[-1] WHEN 'M' THEN 1 WHEN 'G' THEN 1000 ELSE 1000000 END)::BIGINT
           END AS mbps
    FROM public_peering
    QUALIFY row_id = min(row_id) OVER (PARTITION BY asn, snapshot_date, content_key)
        AND snapshot_date = max(snapshot_date) OVER (PARTITION BY asn)
), members AS (
    SELECT exchange_name, asn, coalesce(sum(mbps), 0)::BIGINT AS capacity_mbps
    FROM ports
    WHERE exchange_name IS NOT NULL
    GROUP BY ALL
)
SELECT exchange_name, (row_number() OVER (exchange ORDER BY capacity_mbps DESC, asn))::INTEGER AS place,
       asn, capacity_mbps, count(*) OVER exchange AS n_members,
       capacity_mbps / nullif(sum(capacity_mbps) OVER exchange, 0) AS share
FROM members
WINDOW exchange AS (PARTITION BY exchange_name)
QUALIFY place <= 10
