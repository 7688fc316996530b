-- The accepted records of the three kinds of CSV file, with each file's columns found by its header.
WITH records AS (
    SELECT * FROM landed_fields
    WHERE area = 'tables' AND kind IN ('store_order_lines', 'course_teachers_nl', 'births')
      AND (separator = ';') = (kind = 'store_order_lines')
), cells AS (
    SELECT file_name, records.record_no, records.kind, unnest(records.fields) AS text,
           replace(lower(unnest(header.fields)), ' ', '_') AS name
    FROM records JOIN records AS header USING (file_name)
    WHERE header.record_no = 0 AND records.record_no > 0 AND len(records.fields) = len(header.fields)
), named AS (
    SELECT kind, map_from_entries(list((name, text))) AS texts,
           map_from_entries(list((name, text)) FILTER (regexp_full_match(text, '-?[0-9]+'))) AS wholes,
           map_from_entries(list((name, text)) FILTER (regexp_full_match(text, '-?[0-9]+(\.[0-9]{1,2})?'))) AS amounts
    FROM cells WHERE name IS NOT NULL GROUP BY file_name, record_no, kind
)
SELECT kind AS table_name, try_cast(wholes['row_id'] AS BIGINT) AS row_id,
       try_cast(wholes['order_id'] AS BIGINT) AS order_id, texts['order_date'] AS order_date,
       texts['order_priority'] AS order_priority, try_cast(wholes['order_quantity'] AS BIGINT) AS order_quantity,
       try_cast(amounts['sales'] AS DECIMAL(18, 2)) AS sales_amount, texts['discount'] AS discount,
       texts['ship_mode'] AS ship_mode, texts['profit'] AS profit,
       try_cast(amounts['unit_price'] AS DECIMAL(18, 2)) AS unit_price, texts['shipping_cost'] AS shipping_cost,
       texts['customer_name'] AS customer_name, texts['province'] AS province, texts['region'] AS sales_region,
       texts['customer_segment'] AS customer_segment, texts['product_category'] AS product_category,
       texts['product_sub-category'] AS product_subcategory, texts['product_name'] AS product_name,
       texts['product_container'] AS product_container, texts['product_base_margin'] AS product_base_margin,
       texts['ship_date'] AS ship_date
FROM named WHERE kind = 'store_order_lines' AND row_id IS NOT NULL AND order_id IS NOT NULL
UNION ALL BY NAME
SELECT kind AS table_name, texts['cursus'] AS cursus, texts['cursusnaam'] AS cursusnaam,
       try_cast(wholes['collegejaar'] AS INTEGER) AS collegejaar, texts['medewerker'] AS medewerker
FROM named WHERE kind = 'course_teachers_nl'
UNION ALL BY NAME
SELECT kind AS table_name, try_cast(wholes['birth_id'] AS BIGINT) AS birth_id, texts['province'] AS province,
       texts['urban'] AS urban, texts['child_birth'] AS child_birth, texts['age_cat'] AS age_cat,
       try_cast(wholes['age'] AS INTEGER) AS age, try_cast(wholes['parity'] AS INTEGER) AS parity,
       texts['etnicity'] AS etnicity
FROM named WHERE kind = 'births' AND birth_id IS NOT NULL
