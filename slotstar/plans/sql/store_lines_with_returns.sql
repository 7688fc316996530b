-- The retail lines with their return status, and the returns without an order.
SELECT order_id, row_id, product_subcategory, sales_amount, coalesce(status, 'NotReturned') AS return_status
FROM store_order_lines
FULL JOIN (SELECT order_id, min(status) AS status FROM store_returns GROUP BY order_id) USING (order_id)
