SELECT * REPLACE (
    (latitude::DOUBLE / 1e6)::FLOAT AS latitude,
    (longitude::DOUBLE / 1e6)::FLOAT AS longitude,
    (censustractandblock::DOUBLE / 1e12)::FLOAT AS censustractandblock
)
FROM (
    SELECT snapshot, parcelid, file_pos,
           COLUMNS(* EXCLUDE (snapshot, parcelid, file_pos, hashottuborspa, fireplaceflag,
                              propertycountylandusecode, propertyzoningdesc, taxdelinquencyflag))::FLOAT,
           hashottuborspa, fireplaceflag, propertycountylandusecode, propertyzoningdesc, taxdelinquencyflag
    FROM snapshots
)
