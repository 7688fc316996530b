-- Both course-teacher lists in the Dutch layout.
SELECT collegejaar, cursus, cursusnaam, medewerker FROM course_teachers_nl
UNION ALL
SELECT collegeyear, course, coursename, teachernr FROM course_teachers_en
