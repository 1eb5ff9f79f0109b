SELECT snapshot, parcelid, f.buildingqualitytypeid,
       r.buildingqualitytypeid IS NULL AND f.buildingqualitytypeid IS NOT NULL AS filled
FROM filled_by_statistics f JOIN snapshots r USING (snapshot, parcelid)
