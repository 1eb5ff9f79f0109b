WITH numbered AS (
    SELECT snapshot, parcelid, row_number() OVER (PARTITION BY snapshot ORDER BY file_pos) AS place FROM snapshots
),
-- Measuring from each column's minimum keeps the digits of columns that lie far from zero.
shifted AS (SELECT *, number - min(number) OVER (PARTITION BY snapshot, column_name) AS excess FROM double_cells),
known AS (
    SELECT *, lag(number) OVER in_order AS earlier, lead(number) OVER in_order AS later,
           (place - lag(place) OVER in_order) / (lead(place) OVER in_order - lag(place) OVER in_order) AS share,
           avg(excess) OVER (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) AS mean
    FROM shifted JOIN numbered USING (snapshot, parcelid)
    WHERE number IS NOT NULL
    WINDOW in_order AS (PARTITION BY snapshot, column_name ORDER BY place)
),
counts AS (SELECT snapshot, column_name, number, count(*) AS n FROM known GROUP BY ALL),
contenders AS (FROM counts QUALIFY row_number() OVER (PARTITION BY snapshot, column_name ORDER BY n DESC, number) <= 3),
modes AS (
    SELECT snapshot, column_name, hidden.number, first(c.number ORDER BY c.n - (c.number = hidden.number)::INT DESC, c.number) AS mode
    FROM counts hidden JOIN contenders c USING (snapshot, column_name)
    GROUP BY ALL
),
tested AS (FROM known JOIN modes USING (snapshot, column_name, number) WHERE share IS NOT NULL)
SELECT snapshot, column_name, count(number) AS n_tested, avg(abs(number)) AS mae_zero,
       avg(abs(excess - mean)) AS mae_mean, avg(abs(number - mode)) AS mae_mode, avg(abs(number - earlier)) AS mae_forward,
       avg(abs(number - earlier - (later - earlier) * share)) AS mae_interpolated
FROM (SELECT DISTINCT snapshot, column_name FROM double_cells) LEFT JOIN tested USING (snapshot, column_name)
GROUP BY snapshot, column_name
