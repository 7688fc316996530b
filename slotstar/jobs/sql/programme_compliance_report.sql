-- The share of programme days and teacher days that break each rule.
WITH taught AS (
    SELECT teacher, session_date, start_ts, hours
    FROM valid_activities
    JOIN named_course_teachers ON course_number = ltrim(course, '0')
    WHERE hours <> 0 AND group_size <> 0
    QUALIFY row_number() OVER (PARTITION BY teacher, start_ts ORDER BY line_no) = 1
), teacher_days AS (
    SELECT sum(round(hours * 3600)) > 8 * 3600 AS over_8,
           hour(min(start_ts)) = 8 AND hour(max(start_ts)) = 15 AS first_and_last
    FROM taught
    GROUP BY teacher, session_date
), tallies (kpi, violations, total) AS (
    SELECT 'contact_under_4', count(*) FILTER (under_4), count(*) FROM programme_day_load WHERE contact_hours <> 0
    UNION ALL
    SELECT 'contact_over_6', count(*) FILTER (over_6), count(*) FROM programme_day_load WHERE contact_hours <> 0
    UNION ALL
    SELECT 'span_over_limit', count(*) FILTER (over_limit), count(*) FROM programme_day_load
    UNION ALL
    SELECT 'first_and_last', count(*) FILTER (first_and_last), count(*) FROM programme_day_load
    UNION ALL
    SELECT 'friday_late', count(*) FILTER (friday_late), count(*) FROM programme_day_load WHERE isodow(session_date) = 5
    UNION ALL
    SELECT 'teacher_over_8', count(*) FILTER (over_8), count(*) FROM teacher_days
    UNION ALL
    SELECT 'teacher_first_and_last', count(*) FILTER (first_and_last), count(*) FROM teacher_days
)
SELECT *, 100 * violations / nullif(total, 0) AS percentage
FROM tallies
