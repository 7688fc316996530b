-- The share of college weeks and days that break each rule.
WITH rules AS (
    SELECT segment, unnest(['course_week_over_4_days', 'programme_week_over_4_days', 'day_under_4_hours']) AS kpi
    FROM (VALUES ('all'), ('part_time')) listed (segment)
), flags AS (
    SELECT segment, basis || '_week_over_4_days' AS kpi, over_4 AS broken FROM college_weekly_spread
    UNION ALL SELECT segment, 'day_under_4_hours', under_4 FROM college_programme_day_spans
)
SELECT segment, kpi, count(*) FILTER (broken) AS violations, count(broken) AS total,
       100 * violations / nullif(total, 0) AS percentage
FROM rules
LEFT JOIN flags USING (segment, kpi)
GROUP BY segment, kpi
