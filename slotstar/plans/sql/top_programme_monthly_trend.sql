-- Monthly means of the ten leading programmes of each ranking.
WITH leaders (top_list, source, programme) AS (
    SELECT 'uni_contact', 'uni', programme FROM rank_programmes_by_contact WHERE top_10
    UNION ALL SELECT 'uni_size', 'uni', programme FROM rank_programmes_by_size WHERE top_10
    UNION ALL SELECT source, source, programme FROM rank_programmes_by_span WHERE top_10 AND source <> 'uni'
)
SELECT top_list, programme, month, year, mean_hours, mean_size
FROM leaders
JOIN monthly_programme_trend USING (source, programme)
