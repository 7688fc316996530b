-- The retail customers.
SELECT DISTINCT customer_id, customer_name, province, sales_region, customer_segment
FROM store_star_rows
