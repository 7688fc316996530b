-- The records of all landed text files, for files without stray quotes. The header is record 0.
SELECT area, file_name, kind, generate_subscripts(records, 1) - 1 AS record_no, unnest(records) AS record,
       regexp_matches(content, '^[\r\n]*[^\r\n]*;') AS starts_with_semicolons
FROM (
    SELECT *, regexp_extract_all(content, '(?:[^"\r\n]|"[^"]*")+') AS records
    FROM (
        SELECT area, file_name, kind,
               CASE WHEN kind = 'births' THEN decode(file_bytes) ELSE array_to_string(
                   [chr(('0x' || byte)::INTEGER) FOR byte IN regexp_extract_all(hex(file_bytes), '..')], ''
               ) END AS content
        FROM (
            SELECT 'exports' AS area, * FROM export_files
            UNION ALL BY NAME SELECT 'yearly' AS area, * FROM yearly_export_files
            UNION ALL BY NAME SELECT 'tables' AS area, * FROM csv_files
        )
    )
)
