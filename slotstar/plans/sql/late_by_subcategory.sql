-- Late retail lines per subcategory.
SELECT product_subcategory, count(*) FILTER (late = 'Late') AS late_lines,
       count(*) FILTER (late = 'NotLate') AS not_late_lines, count(*) FILTER (late IS NULL) AS unknown_lines
FROM store_star_rows
GROUP BY product_subcategory
