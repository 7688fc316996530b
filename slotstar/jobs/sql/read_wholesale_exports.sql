-- The accepted records of the sales files, typed.
SELECT file_name, record_no, try_cast(fields[1] AS BIGINT) AS order_id,
       CASE WHEN regexp_full_match(fields[2], '\d{1,2}[/-]\d{1,2}[/-]\d{2}')
            THEN try_strptime(replace(fields[2], '/', '-'), '%m-%d-%y')
            WHEN regexp_full_match(fields[2], '\d{1,2}[/-]\d{1,2}[/-]\d{4}') AND fields[2] NOT LIKE '%0000'
            THEN try_strptime(replace(fields[2], '/', '-'), '%m-%d-%Y')
       END::DATE AS order_date,
       fields[3] AS customer_name, fields[4] AS customer_country, fields[5] AS product_name,
       fields[6] AS product_category, amounts[1] AS order_price_total, amounts[2] AS product_order_price_total
FROM (
    SELECT *, [
               CASE WHEN regexp_full_match(text, '-?[0-9]{1,16}(\.[0-9]{1,2})?') THEN try_cast(text AS DECIMAL(18, 2)) END
               FOR text IN fields[7:8]
           ] AS amounts
    FROM landed_fields
    WHERE area = 'exports' AND kind = 'wholesale' AND separator = ';' AND record_no > 0
      AND len(fields) = 8 AND regexp_full_match(fields[1], '[0-9]{1,18}')
)
