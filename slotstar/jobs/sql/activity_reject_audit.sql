-- The lines of each export by what becomes of them.
WITH outcomes AS (
    SELECT export_year,
           CASE WHEN line_no NOT IN (SELECT line_no FROM line_course_codes) THEN 'no_course_code'
                WHEN cohort IS NULL THEN 'no_cohort'
                WHEN session_date IS NULL THEN 'no_date'
                WHEN line_no NOT IN (SELECT line_no FROM cohort_sessions) THEN 'duplicate'
                ELSE 'kept'
           END AS outcome
    FROM parsed_activities
    LEFT JOIN activity_cohort_labels USING (activity_name)
)
SELECT export_year, outcome, count(*) AS lines,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY export_year) AS percentage
FROM outcomes
GROUP BY export_year, outcome
