SELECT snapshot, column_name, count(number) AS n_known,
       count(*) FILTER (number != narrow) AS n_changed, max(abs(number - narrow)) AS max_abs_error,
       count(DISTINCT number) AS distinct_before, count(DISTINCT narrow) AS distinct_after
FROM (SELECT *, number::FLOAT::DOUBLE AS narrow FROM double_cells)
GROUP BY snapshot, column_name
