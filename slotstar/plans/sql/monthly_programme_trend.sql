-- Monthly means per programme.
WITH measured (source, programme, session_date, hours, size) AS (
    SELECT 'uni', programme, session_date, span_hours, total_size FROM cohort_day_spans
    UNION ALL
    SELECT if(segment = 'all', 'college', 'college_part_time'), programme, session_date, hours, NULL
    FROM college_rated_sessions
    WHERE session_date IS NOT NULL
)
SELECT source, programme, strftime(session_date, '%Y/%m') AS month, year(session_date)::INT AS year,
       avg(hours) AS mean_hours, avg(size) AS mean_size
FROM measured
GROUP BY 1, 2, 3, 4
