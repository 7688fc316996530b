-- The distinct teacher names per course number.
SELECT DISTINCT ltrim(course, '0') AS course_number, teacher_lastname AS teacher
FROM course_teachers_en
WHERE regexp_full_match(course, '\d+') AND teacher_lastname IS NOT NULL
