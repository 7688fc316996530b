-- Lectures and tutorials per staffed course.
SELECT course, count(*) AS lessons, sum(round(hours * 3600)) / 3600 AS hours
FROM (
    SELECT DISTINCT course, session_date, start_ts, hours, activity_name, description
    FROM staffed_activities
    WHERE activity_type IN ('WC', 'HC') AND description IS NOT NULL
)
GROUP BY course
