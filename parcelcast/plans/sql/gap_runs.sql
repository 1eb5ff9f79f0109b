WITH numbered AS (
    SELECT snapshot, column_name, cell,
           row_number() OVER so_far - 1 AS pos,
           count(cell) OVER so_far AS values_so_far,
           count(*) OVER (PARTITION BY snapshot, column_name) AS n_rows
    FROM snapshot_cells
    WHERE column_name IN ('latitude', 'longitude', 'regionidcounty', 'regionidcity', 'regionidneighborhood', 'yearbuilt')
    WINDOW so_far AS (PARTITION BY snapshot, column_name ORDER BY file_pos)
)
SELECT snapshot, column_name, min(pos) AS start_pos, count(*) AS run_length,
       CASE WHEN min(pos) = 0 THEN 'leading' WHEN max(pos) = n_rows - 1 THEN 'trailing' ELSE 'inner' END AS kind
FROM numbered
WHERE cell IS NULL
GROUP BY snapshot, column_name, values_so_far, n_rows
