-- The first six lines of every export.
SELECT export_year, row_number() OVER (PARTITION BY export_year ORDER BY line_no)::INT AS preview_no,
       * EXCLUDE (export_year)
FROM uni_activities
QUALIFY preview_no <= 6
