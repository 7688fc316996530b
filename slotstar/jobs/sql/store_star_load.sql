-- The retail fact.
SELECT order_id, row_id, order_date, order_quantity, sales_amount, profit, unit_price, shipping_cost, late,
       product_id, customer_id, return_status_id
FROM store_star_rows
