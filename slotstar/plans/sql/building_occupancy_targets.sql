-- The rooms of each building and year that reach 70% occupancy.
SELECT year, left(regexp_replace(room, 'ZZ ', ''), 2) AS building, count(*) AS rooms,
       count(*) FILTER (percentage >= 70) AS rooms_on_target,
       sum(greatest(0.7 * available_hours - hours, 0)) AS missing_hours,
       100 * rooms_on_target / rooms AS percentage_on_target
FROM room_occupancy_yearly
GROUP BY year, building
