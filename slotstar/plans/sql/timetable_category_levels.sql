-- The numbered values of the categorical columns.
WITH cells AS (
    SELECT 'activity_type' AS field, activity_type AS value FROM parsed_activities
    UNION ALL SELECT 'programme', programme FROM parsed_activities
    UNION ALL SELECT 'room', room FROM parsed_activities
    UNION ALL SELECT 'college_activity', activity FROM college_activities
)
SELECT field, value, row_number() OVER (PARTITION BY field ORDER BY value) AS level_no, count(*) AS row_count
FROM cells
WHERE value IS NOT NULL
GROUP BY field, value
