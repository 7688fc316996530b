-- Contact hours per university teacher and day.
SELECT teacher, session_date, count(*) AS sessions, sum(round(hours * 3600)) / 3600 AS contact_hours,
       min(start_ts) AS first_start, max(start_ts) AS last_start, contact_hours > 8 AS over_8,
       hour(first_start) = 8 AND hour(last_start) = 15 AS first_and_last
FROM teacher_sessions
GROUP BY teacher, session_date
