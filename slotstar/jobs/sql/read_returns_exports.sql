-- The accepted records of the returns lists.
SELECT file_name, record_no, try_cast(fields[1] AS BIGINT) AS order_id, fields[2] AS status
FROM landed_fields
WHERE area = 'exports' AND kind = 'returns' AND separator = ';' AND record_no > 0
  AND len(fields) = 2 AND regexp_full_match(fields[1], '[0-9]{1,18}')
