-- The timetable exports of both landing areas, each split at its own separator, numbered through all years.
SELECT row_number() OVER (ORDER BY export_year, file_name, record_no) AS line_no, *
FROM (
    SELECT coalesce(nullif(regexp_extract(file_name, '[0-9]{4}-[0-9]{4}'), ''), 'delivered') AS export_year,
           * EXCLUDE (area, separator, starts_with_semicolons)
    FROM landed_activities
    WHERE (separator = ';') = starts_with_semicolons AND (
        area = 'yearly'
        OR area = 'exports' AND file_name NOT IN (SELECT file_name FROM yearly_export_files WHERE kind = 'activities')
    )
)
