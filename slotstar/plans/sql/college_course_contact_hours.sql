-- Contact hours per college course over the distinct lessons.
SELECT course_code AS course, sum(round(hours * 3600)) / 3600 AS contact_hours,
       contact_hours < 4 AS under_4, contact_hours > 6 AS over_6
FROM (SELECT DISTINCT * EXCLUDE (line_no) FROM college_lessons)
GROUP BY course_code
HAVING contact_hours <> 0
