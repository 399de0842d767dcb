WITH presences AS (
    SELECT asn, facility,
           lower(regexp_replace(country, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS bare_country,
           lower(regexp_replace(city, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS bare_city,
           coalesce(nullif(bare_country, ''), 'unknown') AS land,
           coalesce(nullif(bare_city, ''), 'unknown') AS town
    FROM private_peering
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY asn)
), at_each_grain AS (
    SELECT asn, facility, unnest(['city', 'country', 'all']) AS grain, unnest([land, land, '']) AS country,
           unnest([town, '', '']) AS city
    FROM presences
)
SELECT grain, country, city, count(DISTINCT asn) AS n_networks, count(DISTINCT facility) AS n_facilities,
       count(DISTINCT (asn, facility)) FILTER (facility IS NOT NULL) AS n_presences
FROM at_each_grain
GROUP BY ALL
