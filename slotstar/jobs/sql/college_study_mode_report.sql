-- The share of weeks and days that break each rule, for full-time and for part-time sessions.
WITH segmented AS (
    SELECT segment, sessions.* FROM college_study_modes JOIN college_sessions sessions USING (line_no)
), weekly AS (
    SELECT * FROM segmented WHERE class_code IS NOT NULL AND school_year IS NOT NULL AND calendar_week IS NOT NULL
), waits AS (
    SELECT *, date_diff('second', end_ts, lead(start_ts) OVER in_order) AS seconds
    FROM segmented
    WINDOW in_order AS (PARTITION BY segment, session_date, programme ORDER BY start_ts NULLS LAST, line_no)
), flags (segment, kpi, broken) AS (
    SELECT segment, 'course_week_over_4_days', count(DISTINCT session_date) > 4
    FROM weekly WHERE course IS NOT NULL GROUP BY segment, course, class_code, school_year, calendar_week
    UNION ALL
    SELECT segment, 'programme_week_over_4_days', count(DISTINCT session_date) > 4
    FROM weekly GROUP BY segment, programme, class_code, school_year, calendar_week
    UNION ALL
    SELECT segment, 'day_under_4_hours', date_diff('second', min(start_ts), max(end_ts)) < 4 * 3600
    FROM segmented GROUP BY segment, session_date, programme
    UNION ALL
    SELECT segment, 'day_with_long_breaks', count(*) FILTER (seconds >= 2 * 3600) >= 2
    FROM waits GROUP BY segment, session_date, programme
), rules AS (
    SELECT segment, unnest([
        'course_week_over_4_days', 'programme_week_over_4_days', 'day_under_4_hours', 'day_with_long_breaks']) AS kpi
    FROM (VALUES ('full_time'), ('part_time')) listed (segment)
)
SELECT segment, kpi, count(*) FILTER (broken) AS violations, count(broken) AS total,
       100 * violations / nullif(total, 0) AS percentage
FROM rules
LEFT JOIN flags USING (segment, kpi)
GROUP BY segment, kpi
