-- The course activities that have a real course code.
SELECT *
FROM course_activities
WHERE course IN (SELECT course FROM course_code_validation WHERE valid)
