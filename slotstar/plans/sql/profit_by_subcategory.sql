-- Retail profit per subcategory.
SELECT product_subcategory, count(*) AS lines, coalesce(sum(profit), 0)::DECIMAL(28, 2) AS profit
FROM store_star_rows
GROUP BY product_subcategory
