SELECT snapshot, column_name, count(DISTINCT cell) AS n_distinct,
       n_distinct + bool_or(cell IS NULL)::INT AS n_distinct_with_null, n_distinct = 1 AS constant
FROM snapshot_cells
GROUP BY snapshot, column_name
