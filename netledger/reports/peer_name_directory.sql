WITH names AS (
    SELECT peer, description AS peer_name
    FROM peers
    WHERE description <> ''
    GROUP BY peer, snapshot_date, description
    QUALIFY row_number() OVER (PARTITION BY peer ORDER BY snapshot_date DESC, count(DISTINCT asn) DESC, description) = 1
)
SELECT peer, peer_name, count(DISTINCT nullif(description, '')) AS n_names, count(DISTINCT asn) AS n_listers,
       min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen, peer IN (SELECT asn FROM networks) AS watched
FROM peers LEFT JOIN names USING (peer)
WHERE peer <> ''
GROUP BY peer, peer_name
