-- First start to last end per college teacher and day.
WITH taught AS (
    SELECT *
    FROM college_sessions
    WHERE teacher IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY teacher, start_ts ORDER BY line_no) = 1
)
SELECT teacher, session_date, min(start_ts) AS first_start, max(end_ts) AS last_end,
       date_diff('second', first_start, last_end) / 3600 AS span_hours, span_hours > 8 AS over_8
FROM taught
GROUP BY teacher, session_date
HAVING span_hours IS NOT NULL
