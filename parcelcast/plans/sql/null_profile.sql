SELECT snapshot, column_name, count(*) AS n_rows, count(*) - count(cell) AS n_missing,
       n_missing / n_rows AS missing_fraction, 100 * n_missing > 98 * n_rows AS sparse
FROM snapshot_cells
GROUP BY snapshot, column_name
