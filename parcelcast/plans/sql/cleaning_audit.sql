WITH cleaned_cells AS (
    FROM (SELECT snapshot, parcelid, COLUMNS(* EXCLUDE (snapshot, parcelid))::VARCHAR FROM cleaned_snapshots)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (snapshot, parcelid))))
)
SELECT snapshot, column_name,
       count(*) - count(raw.cell) AS missing_before, count(*) - count(cleaned.cell) AS missing_after,
       avg(number) AS mean_before, avg(TRY_CAST(cleaned.cell AS DOUBLE)) FILTER (is_double) AS mean_after
FROM snapshot_cells raw
JOIN cleaned_cells cleaned USING (snapshot, parcelid, column_name)
LEFT JOIN (SELECT *, true AS is_double FROM double_cells) USING (snapshot, parcelid, column_name)
GROUP BY snapshot, column_name
