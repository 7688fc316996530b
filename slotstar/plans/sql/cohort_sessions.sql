-- The first course activity per programme, cohort and start.
SELECT line_no, programme, programme_name, level, cohort, course, activity_type, session_date, year,
       start_ts, end_ts, hours, group_size, room
FROM course_activities
JOIN activity_cohort_labels USING (activity_name)
LEFT JOIN programme_names USING (programme)
WHERE session_date IS NOT NULL AND cohort IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY programme, cohort, start_ts ORDER BY line_no, code_no) = 1
