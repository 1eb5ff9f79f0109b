SELECT * FROM cleaned_snapshots
