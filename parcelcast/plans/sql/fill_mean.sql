SELECT snapshot, parcelid, f.calculatedfinishedsquarefeet, f.lotsizesquarefeet, f.roomcnt, f.taxvaluedollarcnt,
       (list_count([f.calculatedfinishedsquarefeet, f.lotsizesquarefeet, f.roomcnt, f.taxvaluedollarcnt])
        - list_count([r.calculatedfinishedsquarefeet, r.lotsizesquarefeet, r.roomcnt, r.taxvaluedollarcnt]))::INT AS n_filled
FROM filled_by_statistics f JOIN snapshots r USING (snapshot, parcelid)
