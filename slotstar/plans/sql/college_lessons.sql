-- Every row of the college's sheet with its date and times.
SELECT * EXCLUDE (date_serial, start_fraction, end_fraction),
       CASE WHEN date_serial BETWEEN 1 AND 100000 THEN DATE '1899-12-30' + date_serial END AS session_date,
       CASE WHEN start_fraction BETWEEN 0 AND 1
            THEN session_date + to_minutes(floor(start_fraction * 1440 + 0.5)::BIGINT) END AS start_ts,
       CASE WHEN end_fraction BETWEEN 0 AND 1
            THEN session_date + to_minutes(floor(end_fraction * 1440 + 0.5)::BIGINT) END AS end_ts,
       date_diff('second', start_ts, end_ts) / 3600 AS hours
FROM college_activities
