WITH ports AS (
    SELECT *, regexp_replace(speed, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS bare_speed,
           CASE WHEN regexp_full_match(bare_speed, '[0-9]{1,6}(\.[0-9]{1,3})?[MGT]')
                THEN floor(bare_speed[:-2]::DECIMAL(20, 3)
                           * CASE bare_speed[-1] WHEN 'M' THEN 1 WHEN 'G' THEN 1000 ELSE 1000000 END)::BIGINT
           END AS mbps
    FROM public_peering
    QUALIFY row_id = min(row_id) OVER (PARTITION BY asn, snapshot_date, content_key)
), days AS (
    SELECT asn, snapshot_date, count(*) AS n_ports, count(*) - count(mbps) AS n_unknown,
           count(DISTINCT exchange_name) AS n_exchanges, coalesce(sum(mbps), 0)::BIGINT AS capacity_mbps
    FROM ports
    GROUP BY ALL
)
SELECT *, capacity_mbps - lag(capacity_mbps) OVER in_order AS change_mbps,
       max(capacity_mbps) OVER (in_order RANGE INTERVAL 6 DAYS PRECEDING) AS week_peak_mbps
FROM days
WINDOW in_order AS (PARTITION BY asn ORDER BY snapshot_date)
