-- Every export line with placeholders masked and its text typed.
WITH masked AS (
    SELECT line_no, export_year,
           CASE WHEN COLUMNS(* EXCLUDE (line_no, export_year)) NOT LIKE '#%'
                THEN COLUMNS(* EXCLUDE (line_no, export_year)) END
    FROM uni_activities
), typed AS (
    SELECT *, split_part(activity_date, ' ', 1) AS day_text,
           CASE WHEN contains(day_text, '0000') THEN NULL
                WHEN regexp_full_match(day_text, '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(day_text, '%Y-%m-%d')
                WHEN regexp_full_match(day_text, '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(day_text, '%d-%m-%Y')
           END::DATE AS session_date,
           CASE WHEN regexp_full_match(time_from, '([01]?\d|2[0-3]):[0-5]\d:[0-5]\d')
                THEN session_date + try_cast(time_from AS TIME) END AS start_ts,
           CASE WHEN regexp_full_match(time_to, '([01]?\d|2[0-3]):[0-5]\d:[0-5]\d')
                THEN session_date + try_cast(time_to AS TIME) END AS end_ts
    FROM masked
)
SELECT line_no, export_year, activity_name, description, hostkey_1, hostkey_2, activity_type,
       regexp_extract(activity_name, '^[^ ]*') AS programme, session_date, year(session_date)::INT AS year,
       start_ts, end_ts, coalesce(date_diff('second', start_ts, end_ts), 0) / 3600 AS hours,
       CASE WHEN regexp_full_match(group_size, '\d{1,9}') THEN group_size::BIGINT END AS group_size, room
FROM typed
