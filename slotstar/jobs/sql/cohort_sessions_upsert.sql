-- The log of merging the exports one by one.
WITH offers AS (
    SELECT DISTINCT export_year, programme, cohort, start_ts
    FROM line_course_codes
    JOIN activity_cohort_labels USING (activity_name)
    WHERE session_date IS NOT NULL AND cohort IS NOT NULL
), merged AS (
    SELECT export_year, export_year = min(export_year) OVER (PARTITION BY programme, cohort, start_ts) AS is_new
    FROM offers
)
SELECT export_year, count(is_new) AS offered, count(*) FILTER (is_new) AS inserted, offered - inserted AS matched,
       sum(inserted) OVER (ORDER BY export_year)::BIGINT AS table_rows
FROM (SELECT DISTINCT export_year FROM uni_activities)
LEFT JOIN merged USING (export_year)
GROUP BY export_year
