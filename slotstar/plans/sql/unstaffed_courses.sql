-- The timetabled courses and years without a teacher on record.
SELECT course, year, count(*) AS activities, sum(round(hours * 3600)) / 3600 AS hours
FROM course_activities
WHERE year IS NOT NULL
  AND NOT EXISTS (FROM course_teachers_union WHERE medewerker IS NOT NULL AND cursus = course AND collegejaar = year)
GROUP BY course, year
