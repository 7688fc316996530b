-- The activities with a room, a date and a teacher on record.
SELECT line_no, code_no, course, year, activity_name, description, activity_type, session_date,
       start_ts, end_ts, hours, room
FROM course_activities
WHERE room IS NOT NULL AND session_date IS NOT NULL
  AND EXISTS (FROM course_teachers_union WHERE medewerker IS NOT NULL AND cursus = course AND collegejaar = year)
