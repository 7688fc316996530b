-- Programmes ranked by summed class size.
WITH totals AS (
    SELECT programme, sum(group_size)::BIGINT AS total_size,
           CASE WHEN bool_and(group_size IS NOT NULL) THEN total_size END AS strict_size
    FROM cohort_sessions
    GROUP BY programme
)
SELECT *, rank() OVER (ORDER BY total_size DESC) AS rank_no,
       row_number() OVER (ORDER BY total_size DESC, programme) AS position_no, rank_no <= 10 AS top_10
FROM totals
WHERE total_size > 0
