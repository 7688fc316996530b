-- Each source's programmes ranked by summed day length.
WITH totals AS (
    SELECT source, programme, sum(round(span_hours * 3600)) / 3600 AS span_hours
    FROM day_spans_by_source
    GROUP BY source, programme
)
SELECT *, rank() OVER (PARTITION BY source ORDER BY span_hours DESC) AS rank_no,
       row_number() OVER (PARTITION BY source ORDER BY span_hours DESC, programme) AS position_no,
       rank_no <= 10 AS top_10
FROM totals
WHERE span_hours <> 0
