-- Breaks per college programme day.
WITH waits AS (
    SELECT session_date, programme, greatest(date_diff('second', end_ts, lead(start_ts) OVER in_order), 0) AS seconds
    FROM college_sessions
    WHERE session_date IS NOT NULL
    WINDOW in_order AS (PARTITION BY session_date, programme ORDER BY start_ts NULLS LAST, line_no)
)
SELECT session_date, programme, sum(seconds) / 3600 AS break_hours,
       count(*) FILTER (seconds >= 2 * 3600) AS long_breaks, long_breaks >= 2 AS flagged
FROM waits
GROUP BY session_date, programme
