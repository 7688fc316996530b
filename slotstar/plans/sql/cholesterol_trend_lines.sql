-- Eighty points on each least-squares line between cholesterol and age.
WITH pairs AS (
    SELECT 'chol_on_age' AS line, age AS x, chol AS y FROM cholesterol_exams
    UNION ALL SELECT 'age_on_chol', chol, age FROM cholesterol_exams
), fits AS (
    SELECT line, min(x) AS low, max(x) AS high, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
           unnest(generate_series(1, 80))::INT AS point_no
    FROM pairs
    WHERE isfinite(x) AND isfinite(y)
    GROUP BY line
)
SELECT line, point_no, low + (high - low) * (point_no - 1) / 79 AS x, intercept + slope * x AS y, slope, intercept
FROM fits
WHERE low < high
