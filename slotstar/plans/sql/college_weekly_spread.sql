-- Teaching days per class and week, by course and by programme.
SELECT segment, basis, subject, class_code, school_year, calendar_week,
       count(DISTINCT session_date) AS teaching_days, teaching_days > 4 AS over_4
FROM (
    SELECT 'course' AS basis, course AS subject, * FROM college_rated_sessions
    UNION ALL SELECT 'programme', programme, * FROM college_rated_sessions
)
WHERE subject IS NOT NULL AND class_code IS NOT NULL AND school_year IS NOT NULL AND calendar_week IS NOT NULL
  AND session_date IS NOT NULL
GROUP BY segment, basis, subject, class_code, school_year, calendar_week
