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
), runs AS (
    SELECT run_id, arg_min(asn, line_no) AS asn, arg_min(site, line_no) AS site,
           arg_min(logged_at, line_no) AS started_at,
           arg_max(message[9:], line_no) FILTER (starts_with(message, 'Loading ')) AS last_dataset,
           arg_max(message, line_no) AS last_message,
           bool_or(log_level = 'ERROR') AS had_error,
           bool_or(message = 'Run finished') AS finished
    FROM entries
    GROUP BY run_id
)
SELECT * EXCLUDE (finished),
       (SELECT first(later.run_id ORDER BY later.started_at, later.run_id)
        FROM runs later
        WHERE later.finished AND later.asn = stopped.asn AND later.site = stopped.site
          AND later.started_at > stopped.started_at
          AND later.started_at::DATE = stopped.started_at::DATE) AS recovered_by
FROM runs stopped
WHERE NOT finished
