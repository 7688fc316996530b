-- Wholesale sales per product name.
SELECT product_name, count(*) AS lines, coalesce(sum(product_order_price_total), 0)::DECIMAL(28, 2) AS sales_amount
FROM wholesale_lines
GROUP BY product_name
