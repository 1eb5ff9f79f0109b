WITH misfits AS (
    SELECT line_id
    FROM line_fields
    WHERE delivery = 'properties' AND NOT CASE
        WHEN field IS NULL THEN place > 1
        WHEN place = 1 OR place BETWEEN 42 AND 45 THEN is_integer
        WHEN place <= 41 THEN is_decimal
        WHEN place <= 47 THEN is_boolean
        ELSE true END
)
SELECT line_id, file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_id) - 1 AS row_pos,
       TRY_CAST(fields[1] AS BIGINT) AS parcelid,
       TRY_CAST(fields[2] AS DOUBLE) AS calculatedfinishedsquarefeet,
       TRY_CAST(fields[3] AS DOUBLE) AS lotsizesquarefeet,
       TRY_CAST(fields[4] AS DOUBLE) AS finishedfloor1squarefeet,
       TRY_CAST(fields[5] AS DOUBLE) AS finishedsquarefeet6,
       TRY_CAST(fields[6] AS DOUBLE) AS finishedsquarefeet12,
       TRY_CAST(fields[7] AS DOUBLE) AS finishedsquarefeet15,
       TRY_CAST(fields[8] AS DOUBLE) AS finishedsquarefeet50,
       TRY_CAST(fields[9] AS DOUBLE) AS basementsqft,
       TRY_CAST(fields[10] AS DOUBLE) AS garagetotalsqft,
       TRY_CAST(fields[11] AS DOUBLE) AS poolsizesum,
       TRY_CAST(fields[12] AS DOUBLE) AS yardbuildingsqft17,
       TRY_CAST(fields[13] AS DOUBLE) AS bedroomcnt,
       TRY_CAST(fields[14] AS DOUBLE) AS bathroomcnt,
       TRY_CAST(fields[15] AS DOUBLE) AS calculatedbathnbr,
       TRY_CAST(fields[16] AS DOUBLE) AS fullbathcnt,
       TRY_CAST(fields[17] AS DOUBLE) AS threequarterbathnbr,
       TRY_CAST(fields[18] AS DOUBLE) AS roomcnt,
       TRY_CAST(fields[19] AS DOUBLE) AS fireplacecnt,
       TRY_CAST(fields[20] AS DOUBLE) AS garagecarcnt,
       TRY_CAST(fields[21] AS DOUBLE) AS poolcnt,
       TRY_CAST(fields[22] AS DOUBLE) AS unitcnt,
       TRY_CAST(fields[23] AS DOUBLE) AS numberofstories,
       TRY_CAST(fields[24] AS DOUBLE) AS buildingqualitytypeid,
       TRY_CAST(fields[25] AS DOUBLE) AS decktypeid,
       TRY_CAST(fields[26] AS DOUBLE) AS heatingtypeid,
       TRY_CAST(fields[27] AS DOUBLE) AS pooltypeid2,
       TRY_CAST(fields[28] AS DOUBLE) AS pooltypeid10,
       TRY_CAST(fields[29] AS DOUBLE) AS propertylandusetypeid,
       TRY_CAST(fields[30] AS DOUBLE) AS styletypeid,
       TRY_CAST(fields[31] AS DOUBLE) AS structuretaxvaluedollarcnt,
       TRY_CAST(fields[32] AS DOUBLE) AS landtaxvaluedollarcnt,
       TRY_CAST(fields[33] AS DOUBLE) AS taxvaluedollarcnt,
       TRY_CAST(fields[34] AS DOUBLE) AS taxamount,
       TRY_CAST(fields[35] AS DOUBLE) AS yearbuilt,
       TRY_CAST(fields[36] AS DOUBLE) AS assessmentyear,
       TRY_CAST(fields[37] AS DOUBLE) AS taxdelinquencyyear,
       TRY_CAST(fields[38] AS DOUBLE) AS latitude,
       TRY_CAST(fields[39] AS DOUBLE) AS longitude,
       TRY_CAST(fields[40] AS DOUBLE) AS fips,
       TRY_CAST(fields[41] AS DOUBLE) AS censustractandblock,
       TRY_CAST(fields[42] AS BIGINT) AS regionidcounty,
       TRY_CAST(fields[43] AS BIGINT) AS regionidcity,
       TRY_CAST(fields[44] AS BIGINT) AS regionidneighborhood,
       TRY_CAST(fields[45] AS BIGINT) AS regionidzip,
       TRY_CAST(fields[46] AS BOOLEAN) AS hashottuborspa,
       TRY_CAST(fields[47] AS BOOLEAN) AS fireplaceflag,
       fields[48] AS propertycountylandusecode,
       fields[49] AS propertyzoningdesc,
       fields[50] AS taxdelinquencyflag
FROM split_lines
WHERE delivery = 'properties' AND NOT skipped AND len(fields) = 50 AND line_id NOT IN (FROM misfits)
