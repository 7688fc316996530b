-- Programmes ranked by waiting time.
SELECT *, rank() OVER (ORDER BY break_hours DESC) AS rank_no,
       row_number() OVER (ORDER BY break_hours DESC, programme) AS position_no, rank_no <= 10 AS top_10
FROM (SELECT programme, sum(round(break_hours * 3600)) / 3600 AS break_hours FROM session_breaks GROUP BY programme)
WHERE break_hours <> 0
