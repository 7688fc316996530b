-- Each institution's teachers ranked by hours.
WITH totals (source, teacher, hours) AS (
    SELECT 'uni', teacher, sum(round(contact_hours * 3600)) / 3600 FROM teacher_day_load GROUP BY teacher
    UNION ALL
    SELECT 'college', teacher, sum(round(span_hours * 3600)) / 3600 FROM college_teacher_day_spans GROUP BY teacher
)
SELECT *, rank() OVER (PARTITION BY source ORDER BY hours DESC) AS rank_no,
       row_number() OVER (PARTITION BY source ORDER BY hours DESC, teacher) AS position_no, rank_no <= 10 AS top_10
FROM totals
WHERE hours <> 0
