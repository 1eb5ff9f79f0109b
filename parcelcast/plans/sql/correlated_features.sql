-- Measuring from each column's minimum keeps the digits of columns that lie far from zero.
WITH shifted AS (
    SELECT * REPLACE (number - min(number) OVER (PARTITION BY snapshot, column_name) AS number) FROM double_cells
)
SELECT snapshot, a.column_name AS column_a, b.column_name AS column_b,
       count(*) AS n_rows, corr(a.number, b.number) AS correlation
FROM shifted a JOIN shifted b USING (snapshot, parcelid)
WHERE a.column_name < b.column_name AND a.number IS NOT NULL AND b.number IS NOT NULL
GROUP BY snapshot, column_a, column_b
HAVING n_rows >= 30 AND min(a.number) < max(a.number) AND min(b.number) < max(b.number) AND abs(correlation) > 0.9
