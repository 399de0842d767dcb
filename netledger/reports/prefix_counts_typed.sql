WITH trimmed AS (
    SELECT asn, site, snapshot_date, content_key,
           coalesce(regexp_replace(ipv4_prefixes, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS v4,
           coalesce(regexp_replace(ipv6_prefixes, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS v6,
           coalesce(regexp_replace(last_updated, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS updated
    FROM prefix_counts
)
SELECT asn, site, snapshot_date, content_key,
       CASE WHEN regexp_full_match(v4, '[0-9]{1,9}') THEN v4::INTEGER END AS ipv4_count,
       CASE WHEN regexp_full_match(v6, '[0-9]{1,9}') THEN v6::INTEGER END AS ipv6_count,
       CASE WHEN regexp_full_match(updated, '\d{4}-\d\d-\d\d') AND updated >= '0001'
            THEN TRY_CAST(updated AS DATE)
       END AS updated_on,
       (snapshot_date - updated_on)::INTEGER AS age_days,
       (v4 <> '' AND ipv4_count IS NULL)::INTEGER + (v6 <> '' AND ipv6_count IS NULL)::INTEGER
           + (updated <> '' AND updated_on IS NULL)::INTEGER AS n_unreadable
FROM trimmed
