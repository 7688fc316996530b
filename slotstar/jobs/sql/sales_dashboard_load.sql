-- The ten leading entries, with ties, of each sales report.
WITH entries (sheet, label, amount) AS (
    SELECT 'top_customers', customer_name, sales_amount FROM sales_by_customer
    UNION ALL SELECT 'top_products', product_name, sales_amount FROM sales_by_product
    UNION ALL SELECT 'largest_losses', product_subcategory, -profit FROM profit_by_subcategory
    UNION ALL SELECT 'most_returns', product_subcategory, returned_lines FROM returns_by_subcategory
    UNION ALL SELECT 'most_late', product_subcategory, late_lines FROM late_by_subcategory
)
SELECT *
FROM entries
QUALIFY rank() OVER (PARTITION BY sheet ORDER BY amount DESC) <= 10
