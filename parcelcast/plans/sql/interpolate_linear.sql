SELECT snapshot, parcelid, yearbuilt, life FROM cleaned_snapshots
