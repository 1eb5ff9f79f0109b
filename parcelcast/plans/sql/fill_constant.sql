SELECT snapshot, parcelid, decktypeid, threequarterbathnbr, finishedfloor1squarefeet, finishedsquarefeet6,
       finishedsquarefeet12, finishedsquarefeet15, fips, fireplacecnt, fullbathcnt, garagecarcnt, garagetotalsqft,
       pooltypeid2, unitcnt, numberofstories, poolcnt, poolsizesum, pooltypeid10, yardbuildingsqft17,
       taxdelinquencyyear, structuretaxvaluedollarcnt, landtaxvaluedollarcnt, hashottuborspa
FROM filled_by_statistics
