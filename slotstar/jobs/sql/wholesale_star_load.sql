-- The wholesale fact of line amounts.
SELECT CASE WHEN regexp_full_match(order_date_day, '\d{1,2}[/-]\d{1,2}[/-]\d{2}')
            THEN try_strptime(replace(order_date_day, '/', '-'), '%m-%d-%y')
            WHEN regexp_full_match(order_date_day, '\d{1,2}[/-]\d{1,2}[/-]\d{4}') AND order_date_day NOT LIKE '%0000'
            THEN try_strptime(replace(order_date_day, '/', '-'), '%m-%d-%Y')
       END::DATE AS order_date,
       product_order_price_total AS sales_amount,
       dense_rank() OVER (ORDER BY product_name, product_category) AS product_id,
       dense_rank() OVER (ORDER BY customer_name, customer_country) AS customer_id
FROM wholesale_lines
