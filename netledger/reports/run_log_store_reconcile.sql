WITH lines AS (
    SELECT DISTINCT run_id, line_no, asn,
           regexp_extract(log_line,
                          '(?s)^(\d\d/\d\d/\d{4} (?:0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AP]M)- .*? - .*? - (.*)$',
                          ['stamp', 'message']) AS part
    FROM run_logs
), entries AS (
    SELECT run_id, line_no, asn, try_strptime(part.stamp, '%d/%m/%Y %I:%M:%S %p') AS logged_at, part.message AS message
    FROM lines
    WHERE logged_at IS NOT NULL
), run_dates AS (
    SELECT run_id, first(logged_at ORDER BY NOT starts_with(message, 'Fetch '), line_no)::DATE AS snapshot_date
    FROM entries
    GROUP BY run_id
), sections AS (
    SELECT run_id, line_no, asn, snapshot_date, message[9:] AS dataset
    FROM entries JOIN run_dates USING (run_id)
    WHERE starts_with(message, 'Loading ')
), logged AS (
    SELECT s.asn, s.snapshot_date, s.dataset, count(DISTINCT (s.run_id, s.line_no)) AS n_loads,
           count(*) FILTER (regexp_full_match(message, 'Row [0-9]+ inserted')) AS n_logged
    FROM entries e ASOF JOIN sections s ON e.run_id = s.run_id AND e.line_no >= s.line_no
    GROUP BY ALL
), held AS (
    SELECT asn, snapshot_date, site || '_counts' AS dataset, content_key FROM prefix_counts
    UNION ALL SELECT asn, snapshot_date, 'public_peering', content_key FROM public_peering
    UNION ALL SELECT asn, snapshot_date, 'private_peering', content_key FROM private_peering
    UNION ALL SELECT asn, snapshot_date, 'prefix_v' || ip_version, content_key FROM prefixes
    UNION ALL SELECT asn, snapshot_date, 'peer_v' || ip_version, content_key FROM peers
    UNION ALL SELECT asn, snapshot_date, 'exchange_presence', content_key FROM exchange_presence
)
SELECT asn, snapshot_date, dataset, n_loads, n_logged, count(content_key) AS n_stored,
       CASE WHEN n_stored < n_logged THEN 'lost' WHEN n_stored > n_logged THEN 'unlogged' ELSE 'equal' END AS status
FROM logged LEFT JOIN held USING (asn, snapshot_date, dataset)
GROUP BY asn, snapshot_date, dataset, n_loads, n_logged
