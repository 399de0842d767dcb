WITH landed AS (
    SELECT 'registry' AS site, * FROM registry_pages
    UNION ALL
    SELECT 'routing' AS site, * FROM routing_pages
), paired AS (
    SELECT asn, (fetched_at AT TIME ZONE 'UTC')::DATE AS snapshot_date,
           last(page_id ORDER BY fetched_at, page_id) FILTER (good AND site = 'registry') AS registry_page_id,
           last(page_id ORDER BY fetched_at, page_id) FILTER (good AND site = 'routing') AS routing_page_id
    FROM (SELECT *, http_status = 200 AND html ILIKE '%</html>%' AS good FROM landed)
    GROUP BY ALL
)
SELECT *, CASE WHEN registry_page_id IS NULL AND routing_page_id IS NULL THEN 'neither'
               WHEN registry_page_id IS NULL THEN 'routing_only'
               WHEN routing_page_id IS NULL THEN 'registry_only'
               ELSE 'both'
          END AS status
FROM paired
