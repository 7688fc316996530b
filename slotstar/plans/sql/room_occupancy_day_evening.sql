-- Occupancy by staffed activities, with and without the evening.
WITH totals AS (
    SELECT room, sum(date_diff('second', start_ts, end_ts)) / 3600 AS hours,
           (SELECT count(DISTINCT session_date) FROM staffed_activities) AS days
    FROM (SELECT DISTINCT room, start_ts, end_ts FROM staffed_activities)
    WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL
    GROUP BY room
)
SELECT *, hours / (8 * days) AS day_occupancy, hours / (14 * days) AS full_day_occupancy
FROM totals
