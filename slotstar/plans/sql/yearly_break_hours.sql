-- Waiting time per calendar year.
SELECT year(session_date)::INT AS year, count(*) AS sessions, sum(round(break_hours * 3600)) / 3600 AS break_hours
FROM session_breaks
GROUP BY 1
