-- The activity and teacher dimensions joined on course.
WITH teachers AS (
    SELECT row_number() OVER (ORDER BY course, teachernr) AS teacher_id, *
    FROM (SELECT DISTINCT course, teachernr FROM course_teachers_en)
)
SELECT activity_id, teacher_id, course, start_ts, end_ts, teachernr
FROM activity_dimension
FULL JOIN teachers USING (course)
