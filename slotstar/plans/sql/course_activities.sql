-- One row per distinct activity and course code.
SELECT line_no, code_no, course, activity_name, description, activity_type, programme, session_date, year,
       start_ts, end_ts, hours, group_size, room
FROM line_course_codes
QUALIFY row_number() OVER (
    PARTITION BY course, activity_name, description, activity_type, session_date, start_ts, end_ts, group_size, room
    ORDER BY line_no, code_no) = 1
