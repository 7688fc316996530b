-- Cohort days under, at and over each candidate limit.
WITH rules AS (
    SELECT measure, unnest([4, 6, 8, 8.15, 8.75]) AS limit_hours FROM (VALUES ('contact'), ('span')) listed (measure)
), days AS (
    SELECT 'contact' AS measure, round(contact_hours * 3600) AS seconds FROM cohort_day_contact_hours
    UNION ALL SELECT 'span', round(span_hours * 3600) FROM cohort_day_spans
)
SELECT measure, (limit_hours * 3600)::INT AS limit_seconds, limit_hours::DOUBLE AS limit_hours,
       count(*) FILTER (seconds < limit_hours * 3600) AS days_under,
       count(*) FILTER (seconds = limit_hours * 3600) AS days_at,
       count(*) FILTER (seconds > limit_hours * 3600) AS days_over
FROM rules
LEFT JOIN days USING (measure)
GROUP BY measure, limit_hours
