SELECT coalesce(COLUMNS(* EXCLUDE (snapshot, matched)), '-999')
FROM (SELECT * REPLACE (hashottuborspa::INT AS hashottuborspa, fireplaceflag::INT AS fireplaceflag) FROM listed_parcels)
WHERE snapshot = 2016
