-- Bookings and hours per room and month once every line has arrived.
SELECT room, strftime(session_date, '%Y/%m') AS month, count(*) AS bookings, sum(round(hours * 3600)) / 3600 AS hours
FROM (SELECT DISTINCT room, session_date, start_ts, end_ts, hours FROM course_activities)
WHERE room IS NOT NULL AND session_date IS NOT NULL
GROUP BY 1, 2
