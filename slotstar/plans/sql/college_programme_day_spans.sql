-- First start to last end per college programme day.
SELECT segment, session_date, programme, min(start_ts) AS first_start, max(end_ts) AS last_end,
       date_diff('second', first_start, last_end) / 3600 AS span_hours, span_hours < 4 AS under_4
FROM college_rated_sessions
GROUP BY segment, session_date, programme
HAVING span_hours IS NOT NULL
