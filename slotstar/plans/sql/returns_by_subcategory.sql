-- Returned retail lines per subcategory.
SELECT product_subcategory, count(*) AS lines, count(*) FILTER (return_status = 'Returned') AS returned_lines,
       100 * returned_lines / lines AS returned_percentage
FROM store_star_rows
GROUP BY product_subcategory
