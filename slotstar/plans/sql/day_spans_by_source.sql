-- The rated days of both institutions.
SELECT 'uni' AS source, programme, session_date, span_hours, total_size FROM cohort_day_spans
UNION ALL
SELECT if(segment = 'all', 'college', 'college_part_time'), programme, session_date, span_hours, NULL
FROM college_programme_day_spans
