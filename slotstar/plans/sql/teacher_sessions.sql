-- Each university teacher's first session per start.
SELECT teacher, start_ts, end_ts, session_date, hours, course, group_size, line_no
FROM cohort_sessions
JOIN named_course_teachers ON course_number = ltrim(course, '0')
WHERE teacher <> 'Docent'
QUALIFY row_number() OVER (PARTITION BY teacher, start_ts ORDER BY line_no) = 1 AND hours <> 0
