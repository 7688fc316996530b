-- First start to last end per cohort day.
SELECT session_date, programme, cohort, min(start_ts) AS first_start, max(end_ts) AS last_end,
       date_diff('second', first_start, last_end) / 3600 AS span_hours,
       coalesce(sum(group_size), 0)::BIGINT AS total_size,
       (dayofweek(session_date) + 1)::INT AS weekday, weekofyear(session_date)::INT AS iso_week,
       span_hours > 8.75 AS over_limit,
       hour(first_start) = 8 AND hour(last_end) = 15 AS first_and_last,
       dayname(session_date) = 'Friday' AND hour(last_end) = 15 AS friday_late
FROM cohort_sessions
GROUP BY session_date, programme, cohort
HAVING span_hours <> 0
