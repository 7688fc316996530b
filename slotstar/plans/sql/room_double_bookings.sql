-- The room days with overlapping bookings.
WITH booked AS (
    SELECT DISTINCT room, session_date, start_ts, end_ts
    FROM course_activities
    WHERE room IS NOT NULL AND start_ts < end_ts
), placed AS (
    SELECT *,
           greatest(start_ts, max(end_ts) OVER (
               PARTITION BY room, session_date ORDER BY start_ts, end_ts
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS free_from,
           (SELECT count(*) FROM booked other
            WHERE other.room = booked.room AND other.session_date = booked.session_date
              AND other.start_ts <= booked.start_ts AND booked.start_ts < other.end_ts) AS running
    FROM booked
)
SELECT room, session_date, count(*) AS bookings, sum(date_diff('second', start_ts, end_ts)) / 3600 AS booked_hours,
       sum(greatest(date_diff('second', free_from, end_ts), 0)) / 3600 AS occupied_hours, max(running) AS peak
FROM placed
GROUP BY room, session_date
HAVING peak >= 2
