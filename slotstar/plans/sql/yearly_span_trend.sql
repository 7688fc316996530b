-- Monthly means summed and averaged per year.
SELECT series, programme, year, count(*) AS months, sum(mean_hours) AS hours_sum, avg(mean_hours) AS hours_mean,
       sum(mean_size) AS size_sum, avg(mean_size) AS size_mean
FROM (
    SELECT source AS series, NULL AS programme, year, mean_hours, mean_size FROM monthly_span_trend
    UNION ALL SELECT top_list, programme, year, mean_hours, mean_size FROM top_programme_monthly_trend
)
GROUP BY series, programme, year
