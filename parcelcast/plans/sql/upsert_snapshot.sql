WITH changed AS (
    SELECT DISTINCT parcelid
    FROM snapshot_cells older JOIN snapshot_cells newer USING (parcelid, column_name)
    WHERE older.snapshot = 2016 AND newer.snapshot = 2017 AND older.cell IS DISTINCT FROM newer.cell
)
SELECT parcelid, snapshot,
       CASE WHEN snapshot = 2016 THEN 'retained'
            WHEN count(*) OVER (PARTITION BY parcelid) = 1 THEN 'inserted'
            WHEN parcelid IN (FROM changed) THEN 'updated'
            ELSE 'unchanged' END AS action,
       * EXCLUDE (snapshot, parcelid, file_pos)
FROM snapshots
QUALIFY snapshot = max(snapshot) OVER (PARTITION BY parcelid)
