SELECT column_name,
       count(*) FILTER (older.cell = newer.cell) AS n_same,
       count(*) FILTER (older.cell != newer.cell) AS n_changed,
       count(*) FILTER (older.cell IS NULL AND newer.cell IS NOT NULL) AS n_gained,
       count(*) FILTER (older.cell IS NOT NULL AND newer.cell IS NULL) AS n_lost,
       count(*) FILTER (older.cell IS NULL AND newer.cell IS NULL) AS n_both_missing
FROM snapshot_cells older JOIN snapshot_cells newer USING (parcelid, column_name)
WHERE older.snapshot = 2016 AND newer.snapshot = 2017
GROUP BY column_name
