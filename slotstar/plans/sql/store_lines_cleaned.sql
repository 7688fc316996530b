-- The retail order lines with typed dates and numbers.
WITH plain AS (
    SELECT row_id, order_id, replace(COLUMNS('.*_date'), '/', '-'), replace(profit, ',', '') AS profit,
           replace(COLUMNS('discount|shipping_cost|product_base_margin'), ',', '.')
    FROM store_order_lines
), typed AS (
    SELECT row_id, order_id,
           CASE WHEN regexp_full_match(COLUMNS('.*_date'), '\d{1,2}-\d{1,2}-\d{2}')
                THEN try_strptime(COLUMNS('.*_date'), '%d-%m-%y')
                WHEN regexp_full_match(COLUMNS('.*_date'), '\d{1,2}-\d{1,2}-\d{4}')
                     AND COLUMNS('.*_date') NOT LIKE '%0000'
                THEN try_strptime(COLUMNS('.*_date'), '%d-%m-%Y')
           END::DATE,
           CASE WHEN regexp_full_match(COLUMNS('profit|discount|cost|margin'), ' *-?\d+(\.\d+)? *')
                THEN try_cast(COLUMNS('profit|discount|cost|margin') AS DECIMAL(18, 2)) END
    FROM plain
)
SELECT row_id, order_id, order_date, ship_date, (ship_date - order_date)::INT AS ship_days,
       CASE WHEN ship_days > 2 THEN 'Late' WHEN ship_days <= 2 THEN 'NotLate' END AS late,
       profit, discount, shipping_cost, product_base_margin
FROM typed
