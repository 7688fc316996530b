-- Booked hours per room and date, on both bases.
WITH held AS (
    SELECT 'cohort' AS basis, line_no, room, session_date, start_ts, hours FROM cohort_sessions
    UNION ALL
    SELECT 'attended', line_no, room, session_date, start_ts, hours
    FROM valid_activities
    WHERE hours <> 0 AND group_size <> 0
), firsts AS (
    SELECT *
    FROM held
    WHERE room IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY basis, room, start_ts ORDER BY line_no) = 1
)
SELECT basis, room, session_date, count(*) AS bookings, sum(round(hours * 3600)) / 3600 AS hours
FROM firsts
GROUP BY basis, room, session_date
