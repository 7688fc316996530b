-- The accepted records of the timetable exports.
SELECT * EXCLUDE (area, separator, starts_with_semicolons)
FROM landed_activities
WHERE area = 'exports' AND separator = ','
