SELECT snapshot, parcelid, row_number() OVER (PARTITION BY snapshot ORDER BY file_pos) - 1 AS row_pos
FROM snapshots
