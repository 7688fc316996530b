-- The wait after each cohort session.
SELECT line_no, session_date, programme, cohort, start_ts, end_ts,
       lead(start_ts) OVER (PARTITION BY session_date, programme, cohort ORDER BY start_ts NULLS LAST) AS next_start,
       greatest(date_diff('second', end_ts, next_start), 0) / 3600 AS break_hours
FROM cohort_sessions
