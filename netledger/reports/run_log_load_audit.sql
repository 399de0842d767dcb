WITH lines AS (
    SELECT DISTINCT run_id, line_no, asn, site,
           regexp_extract(log_line,
                          '(?s)^(\d\d/\d\d/\d{4} (?:0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AP]M)- (.*?) - (.*?) - (.*)$',
                          ['stamp', 'logger', 'log_level', 'message']) AS part
    FROM run_logs
), entries AS (
    SELECT run_id, line_no, asn, site, try_strptime(part.stamp, '%d/%m/%Y %I:%M:%S %p') AS logged_at,
           trim(part.logger, ' ') AS logger, trim(part.log_level, ' ') AS log_level, part.message AS message
    FROM lines
    WHERE logged_at IS NOT NULL
), sections AS (
    SELECT run_id, line_no, asn, message[9:] AS dataset FROM entries WHERE starts_with(message, 'Loading ')
)
SELECT s.run_id, s.line_no, s.asn, s.dataset,
       count(*) FILTER (regexp_full_match(message, 'Row [0-9]+ (inserted|duplicate)')) AS n_read,
       count(*) FILTER (regexp_full_match(message, 'Row [0-9]+ inserted')) AS n_inserted,
       count(*) FILTER (regexp_full_match(message, 'Row [0-9]+ duplicate')) AS n_duplicate,
       bool_or(message = 'Loaded ' || s.dataset) AS finished,
       date_diff('second', min(logged_at), max(logged_at)) AS "seconds",
       n_read / nullif("seconds", 0) AS rows_per_second
FROM entries e ASOF JOIN sections s ON e.run_id = s.run_id AND e.line_no >= s.line_no
GROUP BY s.run_id, s.line_no, s.asn, s.dataset
