-- Mean day length and size per source and month.
SELECT source, strftime(session_date, '%Y/%m') AS month, year(session_date)::INT AS year, count(*) AS days,
       avg(span_hours) AS mean_hours, avg(total_size) AS mean_size
FROM day_spans_by_source
GROUP BY 1, 2, 3
