-- Each record's fields under either separator, without quotes and with null for a missing value.
SELECT *, [
           nullif(nullif(CASE WHEN raw LIKE '"%"' THEN replace(raw[2:-2], '""', '"') ELSE raw END, ''), 'NA')
           FOR raw IN CASE separator
               WHEN ',' THEN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
               ELSE regexp_extract_all(record || ';', '("(?:[^"]|"")*"|[^;]*);', 1)
           END
       ] AS fields
FROM (SELECT *, unnest([',', ';']) AS separator FROM landed_records)
