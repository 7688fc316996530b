-- The timetable records that have ten fields, under either separator.
SELECT area, separator, starts_with_semicolons, file_name, record_no,
       fields[1] AS activity_name, fields[2] AS description, fields[3] AS hostkey_1, fields[4] AS hostkey_2,
       fields[5] AS activity_type, fields[6] AS activity_date, fields[7] AS time_from, fields[8] AS time_to,
       fields[9] AS group_size, fields[10] AS room
FROM landed_fields
WHERE kind = 'activities' AND record_no > 0 AND len(fields) = 10
