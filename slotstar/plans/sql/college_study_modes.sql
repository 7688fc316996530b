-- The part-time and the full-time sessions.
SELECT 'part_time' AS segment, line_no, programme, class_code, start_ts, end_ts
FROM college_sessions
WHERE end_ts >= session_date + TIME '18:00'
UNION ALL
SELECT 'full_time', line_no, programme, class_code, start_ts, end_ts
FROM college_sessions
WHERE end_ts <= session_date + TIME '18:00' AND contains(right(class_code, 3), 'V')
