-- The retail customers, numbered by the year in which they first ordered.
WITH customers AS (
    SELECT customer_name, province, sales_region, customer_segment, count(*) AS lines,
           min(cleaned.order_date) AS first_order_date, max(cleaned.order_date) AS last_order_date
    FROM store_order_lines
    JOIN store_lines_cleaned cleaned USING (row_id)
    GROUP BY customer_name, province, sales_region, customer_segment
)
SELECT row_number() OVER (
           ORDER BY year(first_order_date), customer_name, province, sales_region, customer_segment) AS customer_id, *
FROM customers
