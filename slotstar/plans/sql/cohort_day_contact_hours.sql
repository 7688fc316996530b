-- Contact hours per cohort day.
SELECT session_date, programme, cohort, sum(round(hours * 3600)) / 3600 AS contact_hours,
       coalesce(sum(group_size), 0)::BIGINT AS total_size, contact_hours < 4 AS under_4, contact_hours > 6 AS over_6
FROM cohort_sessions
GROUP BY session_date, programme, cohort
HAVING contact_hours <> 0
