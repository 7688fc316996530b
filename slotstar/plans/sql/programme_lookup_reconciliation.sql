-- The programmes of the timetable against those of the lookup sheet.
WITH timetabled AS (SELECT programme, count(*) AS activities FROM course_activities GROUP BY programme)
SELECT coalesce(timetabled.programme, listed.programme) AS programme, programme_name,
       CASE WHEN lookup_rows IS NULL THEN 'unlisted' WHEN activities IS NULL THEN 'unused' ELSE 'matched' END AS status,
       coalesce(activities, 0) AS activities, coalesce(lookup_rows, 0) AS lookup_rows
FROM timetabled
FULL JOIN programme_names listed ON timetabled.programme IS NOT DISTINCT FROM listed.programme
