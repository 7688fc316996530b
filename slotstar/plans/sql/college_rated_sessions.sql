-- All college sessions, and the part-time ones a second time.
SELECT 'all' AS segment, * FROM college_sessions
UNION ALL
SELECT 'part_time', * FROM college_sessions WHERE end_ts >= session_date + TIME '18:00'
