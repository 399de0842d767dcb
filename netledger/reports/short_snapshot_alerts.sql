WITH sizes AS (
    SELECT asn, snapshot_date, count(DISTINCT (ip_version, content_key)) AS n_keys FROM peers GROUP BY ALL
)
SELECT *, median(n_keys::DOUBLE) OVER earlier AS usual_keys, (count(*) OVER earlier)::INTEGER AS n_earlier
FROM sizes
WINDOW earlier AS (PARTITION BY asn ORDER BY snapshot_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
QUALIFY n_earlier >= 3 AND n_keys < 0.75 * usual_keys
