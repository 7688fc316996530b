-- Rooms ranked by their hours of cohort sessions.
WITH totals AS (
    SELECT room, sum(round(hours * 3600)) / 3600 AS hours FROM room_day_hours WHERE basis = 'cohort' GROUP BY room
)
SELECT *, hours / (8.75 * (SELECT count(DISTINCT session_date) FROM cohort_sessions)) AS occupancy,
       rank() OVER (ORDER BY hours DESC) AS rank_no,
       row_number() OVER (ORDER BY hours DESC, room) AS position_no, rank_no <= 10 AS top_10
FROM totals
