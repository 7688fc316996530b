-- Broken rules and compliant days per programme and year.
SELECT programme, year(session_date)::INT AS year, programme_name, count(*) AS cohort_days,
       count(*) FILTER (under_4) AS under_4_days, count(*) FILTER (over_6) AS over_6_days,
       count(*) FILTER (over_limit) AS over_limit_days, count(*) FILTER (long_breaks > 0) AS long_break_days,
       count(*) FILTER ((under_4 OR over_6 OR over_limit OR long_breaks > 0) IS NOT TRUE) AS compliant_days,
       100 * compliant_days / cohort_days AS compliant_percentage
FROM cohort_day_long_breaks
LEFT JOIN cohort_day_contact_hours USING (session_date, programme, cohort)
LEFT JOIN cohort_day_spans USING (session_date, programme, cohort)
GROUP BY 1, 2, 3
