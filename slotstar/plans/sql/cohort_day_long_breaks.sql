-- Long breaks and waiting time per cohort day.
SELECT session_date, programme, cohort, programme_name, count(*) FILTER (break_hours >= 2) AS long_breaks,
       sum(round(break_hours * 3600)) / 3600 AS break_hours
FROM session_breaks
LEFT JOIN programme_names USING (programme)
GROUP BY session_date, programme, cohort, programme_name
