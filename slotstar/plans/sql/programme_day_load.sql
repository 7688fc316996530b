-- Contact hours and estimated span per programme day.
SELECT session_date, programme, sum(round(hours * 3600)) / 3600 AS contact_hours, sum(group_size)::BIGINT AS total_size,
       contact_hours < 4 AS under_4, contact_hours > 6 AS over_6,
       min(start_ts) AS first_start, max(start_ts) AS last_start,
       (date_diff('second', first_start, last_start) + 6300) / 3600 AS span_hours,
       (span_hours > 8.15) IS TRUE AS over_limit,
       (hour(first_start) = 8 AND hour(last_start) = 15) IS TRUE AS first_and_last,
       (dayname(session_date) = 'Friday' AND hour(last_start) = 15) IS TRUE AS friday_late
FROM valid_activities
WHERE session_date IS NOT NULL
GROUP BY session_date, programme
HAVING total_size > 0
