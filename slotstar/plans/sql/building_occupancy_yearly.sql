-- Rooms and hours per year and building.
SELECT year, left(regexp_replace(room, 'ZZ ', ''), 2) AS building, count(*) AS rooms,
       sum(round(hours * 3600)) / 3600 AS hours
FROM room_occupancy_yearly
GROUP BY year, building
