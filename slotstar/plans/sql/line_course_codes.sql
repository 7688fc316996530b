-- Every digit run in the host keys of every line, in order.
SELECT * EXCLUDE (codes), unnest(codes) AS course, generate_subscripts(codes, 1)::INT AS code_no
FROM (
    SELECT *, regexp_extract_all(coalesce(hostkey_1, ''), '\d+')
              || regexp_extract_all(coalesce(hostkey_2, ''), '\d+') AS codes
    FROM parsed_activities
)
