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
)
SELECT entries.*, count(*) - 1 AS n_extra_lines
FROM lines ASOF JOIN entries ON lines.run_id = entries.run_id AND lines.line_no >= entries.line_no
GROUP BY ALL
