-- Every distinct time slot of a host key, numbered.
SELECT row_number() OVER (ORDER BY course, start_ts::TIME, end_ts::TIME, session_date) AS activity_id, *
FROM (SELECT DISTINCT coalesce(hostkey_1, hostkey_2) AS course, session_date, start_ts, end_ts FROM parsed_activities)
