-- Each activity type's share of a building's bookings per year.
SELECT year, left(regexp_replace(room, 'ZZ ', ''), 2) AS building, activity_type, count(*) AS bookings,
       sum(count(*)) OVER (PARTITION BY year, building)::BIGINT AS building_total,
       100 * bookings / building_total AS percentage
FROM (SELECT DISTINCT year, room, activity_type, session_date, start_ts, end_ts FROM course_activities)
WHERE session_date IS NOT NULL AND room IS NOT NULL AND activity_type IS NOT NULL
GROUP BY year, building, activity_type
