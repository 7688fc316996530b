-- Level and cohort of every activity name, from the words between its first and last.
WITH named AS (
    SELECT activity_name, count(*) AS lines, string_split(activity_name, ' ')[2:-2] AS tokens,
           string_split(upper(activity_name), ' ')[2:-2] AS capitals,
           len([token FOR token IN tokens IF token LIKE 'M%' AND length(token) <= 2]) > 0 AS master
    FROM parsed_activities
    WHERE activity_name IS NOT NULL
    GROUP BY activity_name
)
SELECT activity_name, if(master, 'Master', 'Bachelor') AS level,
       CASE WHEN list_contains(capitals, 'M3') THEN NULL
            WHEN master THEN if(list_contains(capitals, 'M2'), 'm2', 'm1')
            WHEN capitals && ['B4', 'MOD13', 'MOD14', 'MOD15', 'MOD16', 'MOD013', 'MOD014', 'MOD015', 'MOD016']
                THEN 'b4'
            WHEN capitals && ['B3', 'MOD9', 'MOD09', 'MOD10', 'MOD11', 'MOD011', 'MOD12', 'MOD012'] THEN 'b3'
            WHEN capitals && ['B2', 'MOD5', 'MOD6', 'MOD7', 'MOD8', 'MOD05', 'MOD06', 'MOD07', 'MOD08'] THEN 'b2'
            WHEN capitals && ['B1', 'MOD1', 'MOD2', 'MOD3', 'MOD4', 'MOD01', 'MOD02', 'MOD03', 'MOD04'] THEN 'b1'
       END AS cohort,
       lines
FROM named
