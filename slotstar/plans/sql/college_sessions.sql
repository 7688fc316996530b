-- The first lesson with a programme per class and start.
SELECT line_no, educ_code AS programme, class_code, course_code AS course, activity, teacher_name AS teacher,
       school_year, calendar_week, session_date, (dayofweek(session_date) + 1)::INT AS weekday,
       start_ts, end_ts, hours, room
FROM college_lessons
WHERE educ_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY start_ts, class_code ORDER BY line_no) = 1
