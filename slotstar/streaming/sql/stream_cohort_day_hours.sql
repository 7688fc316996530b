-- Contact hours per cohort day once every line has arrived.
SELECT session_date, programme, cohort, count(start_ts) AS sessions, contact_hours, under_4, over_6
FROM cohort_day_contact_hours
JOIN cohort_sessions USING (session_date, programme, cohort)
GROUP BY ALL
