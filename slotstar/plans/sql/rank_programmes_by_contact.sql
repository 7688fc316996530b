-- Programmes ranked by contact hours.
SELECT *, rank() OVER (ORDER BY hours DESC) AS rank_no,
       row_number() OVER (ORDER BY hours DESC, programme) AS position_no, rank_no <= 10 AS top_10
FROM (SELECT programme, sum(round(hours * 3600)) / 3600 AS hours FROM cohort_sessions GROUP BY programme)
WHERE hours > 100
