-- The retail fact with the ids and attributes of its dimensions.
SELECT statused.order_id, row_id, cleaned.order_date, order_quantity, statused.sales_amount, cleaned.profit,
       unit_price, cleaned.shipping_cost, late,
       dense_rank() OVER (ORDER BY product_name, product_category, statused.product_subcategory) AS product_id,
       dense_rank() OVER (ORDER BY customer_name, province, sales_region, customer_segment) AS customer_id,
       dense_rank() OVER (ORDER BY return_status) AS return_status_id,
       product_name, product_category, statused.product_subcategory,
       customer_name, province, sales_region, customer_segment, return_status
FROM store_lines_with_returns statused
LEFT JOIN store_lines_cleaned cleaned USING (row_id)
LEFT JOIN store_order_lines USING (row_id)
