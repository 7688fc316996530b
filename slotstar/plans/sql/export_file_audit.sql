-- Accepted and rejected records per text file, and the first file with the same bytes.
SELECT file_name, kind, octet_length(file_bytes) AS size_bytes, coalesce(records, 0) AS records,
       coalesce(accepted, 0) AS accepted, coalesce(records - accepted, 0) AS rejected,
       nullif(min(file_name) OVER (PARTITION BY file_bytes), file_name) AS copy_of
FROM export_files
LEFT JOIN (
    SELECT file_name, count(*) AS records, count(*) FILTER (
               len(fields) = CASE kind WHEN 'activities' THEN 10 WHEN 'wholesale' THEN 8 ELSE 2 END
               AND (kind = 'activities' OR regexp_full_match(fields[1], '[0-9]{1,18}'))
           ) AS accepted
    FROM landed_fields
    WHERE area = 'exports' AND record_no > 0 AND (separator = ',') = (kind = 'activities')
    GROUP BY file_name
) USING (file_name)
WHERE kind IN ('activities', 'wholesale', 'returns')
