-- Valid codes grouped by chains of shared lines.
WITH RECURSIVE codes AS (
    SELECT DISTINCT line_no, course FROM line_course_codes WHERE course::DOUBLE > 10000000
), links AS (
    SELECT DISTINCT one.course, other.course AS linked FROM codes one JOIN codes other USING (line_no)
), reach AS (
    SELECT course, linked FROM links
    UNION
    SELECT reach.course, links.linked FROM reach JOIN links ON links.course = reach.linked
)
SELECT course, min(linked) AS group_course, count(*) AS group_courses
FROM reach
GROUP BY course
