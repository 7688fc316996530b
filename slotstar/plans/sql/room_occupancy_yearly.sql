-- Bookings, hours and occupancy per year and room.
WITH booked AS (
    SELECT DISTINCT year, room, session_date, start_ts, end_ts, hours
    FROM course_activities
    WHERE session_date IS NOT NULL
), rooms AS (
    SELECT year, room, count(*) AS bookings, sum(round(hours * 3600)) / 3600 AS hours
    FROM booked
    WHERE room IS NOT NULL
    GROUP BY year, room
)
SELECT *, 100 * hours / available_hours AS percentage
FROM rooms
JOIN (SELECT year, 8 * count(DISTINCT session_date) AS available_hours FROM booked GROUP BY year) USING (year)
