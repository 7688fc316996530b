-- The yearly distinct counts that the sketches estimate.
SELECT year, count(*) AS lines, count(DISTINCT programme) AS programmes, count(DISTINCT room) AS rooms,
       count(DISTINCT activity_name) AS activity_names,
       count(DISTINCT (room, start_ts, end_ts))
           FILTER (room IS NOT NULL AND start_ts IS NOT NULL AND end_ts IS NOT NULL) AS bookings
FROM parsed_activities
WHERE year IS NOT NULL
GROUP BY year
