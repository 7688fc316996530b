-- Every course code, whether it is a real one, and its activities.
SELECT course, course::DOUBLE > 10000000 AS valid, count(*) AS activities, min(line_no) AS first_line_no
FROM course_activities
GROUP BY course
