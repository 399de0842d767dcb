WITH named AS (
    SELECT *, regexp_extract(file_name, '_(registry_counts|public_peering|private_peering)_.{11}\.csv$', 1) AS dataset,
           try_strptime(file_name[-15:-5], '%d_%b_%Y')::DATE AS snapshot_date
    FROM snapshot_files
)
SELECT asn, dataset, snapshot_date,
       last(file_id ORDER BY written_at, file_id) AS file_id,
       last(strlen(csv_text) ORDER BY written_at, file_id) AS n_bytes,
       count(*) AS n_writes,
       count(DISTINCT csv_text) AS n_versions
FROM named
WHERE dataset <> '' AND file_name = asn || '_' || dataset || '_' || strftime(snapshot_date, '%d_%b_%Y') || '.csv'
GROUP BY asn, dataset, snapshot_date
