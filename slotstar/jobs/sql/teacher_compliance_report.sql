-- The share of teacher days that break each rule.
WITH tallies (kpi, violations, total) AS (
    SELECT 'uni_over_8', count(*) FILTER (over_8), count(*) FROM teacher_day_load
    UNION ALL SELECT 'uni_first_and_last', count(*) FILTER (first_and_last), count(*) FROM teacher_day_load
    UNION ALL SELECT 'college_span_over_8', count(*) FILTER (over_8), count(*) FROM college_teacher_day_spans
)
SELECT *, 100 * violations / nullif(total, 0) AS percentage
FROM tallies
