-- Control totals of the three yearly reports.
SELECT 'rooms' AS report, year, count(*) AS row_count, sum(round(hours * 3600)) / 3600 AS total
FROM room_occupancy_yearly
GROUP BY year
UNION ALL
SELECT 'buildings', year, count(*), sum(round(hours * 3600)) / 3600 FROM building_occupancy_yearly GROUP BY year
UNION ALL
SELECT 'activity_mix', year, count(*), sum(bookings)::DOUBLE FROM building_activity_mix GROUP BY year
