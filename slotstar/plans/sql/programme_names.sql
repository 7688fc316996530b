-- The lookup sheet as one row per abbreviation.
SELECT abbreviation AS programme, substr(min(full_name), 3) AS programme_name, count(*) AS lookup_rows
FROM uni_programmes
GROUP BY abbreviation
