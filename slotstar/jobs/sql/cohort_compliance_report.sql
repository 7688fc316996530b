-- The share of cohort days that break each rule.
WITH tallies (kpi, violations, total) AS (
    SELECT 'contact_under_4', count(*) FILTER (under_4), count(*) FROM cohort_day_contact_hours
    UNION ALL SELECT 'contact_over_6', count(*) FILTER (over_6), count(*) FROM cohort_day_contact_hours
    UNION ALL SELECT 'span_over_limit', count(*) FILTER (over_limit), count(*) FROM cohort_day_spans
    UNION ALL SELECT 'first_and_last', count(*) FILTER (first_and_last), count(*) FROM cohort_day_spans
    UNION ALL SELECT 'friday_late', count(*) FILTER (friday_late), count(*) FROM cohort_day_spans WHERE weekday = 6
    UNION ALL SELECT 'long_break', count(*) FILTER (long_breaks > 0), count(*) FROM cohort_day_long_breaks
)
SELECT *, 100 * violations / nullif(total, 0) AS percentage,
       CASE WHEN kpi = 'long_break'
            THEN (SELECT coalesce(sum(round(break_hours * 3600)), 0) / 3600 FROM session_breaks) END AS break_hours
FROM tallies
