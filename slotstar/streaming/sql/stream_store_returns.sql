-- One row per order once every line and return has arrived.
SELECT statused.order_id, count(row_id) AS lines, count(*) FILTER (late = 'Late') AS late_lines,
       coalesce(sum(sales_amount), 0)::DECIMAL(28, 2) AS sales_amount, return_status
FROM store_lines_with_returns statused
LEFT JOIN store_lines_cleaned USING (row_id)
GROUP BY statused.order_id, return_status
