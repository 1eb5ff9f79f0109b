WITH wanted AS (
    SELECT 'train' AS dataset, txn_id AS row_id, logerror, parcelid FROM labelled_sales WHERE batch = 2016
    UNION ALL
    SELECT 'score', parcelid, NULL, parcelid FROM scoring_template
),
narrow AS (
    SELECT dataset, row_id, logerror,
           COLUMNS(p.* EXCLUDE (snapshot, parcelid, file_pos,
                                propertycountylandusecode, propertyzoningdesc, taxdelinquencyflag))::FLOAT,
           coalesce(taxdelinquencyflag, '0') AS taxdelinquencyflag
    FROM wanted LEFT JOIN snapshots p ON p.snapshot = 2016 AND p.parcelid = wanted.parcelid
),
seen AS (SELECT list_sort(list(DISTINCT taxdelinquencyflag)) AS texts FROM narrow WHERE dataset = 'train'),
derived AS (
    SELECT narrow.* REPLACE (
               latitude::DOUBLE / 1e6 AS latitude,
               longitude::DOUBLE / 1e6 AS longitude,
               censustractandblock::DOUBLE / 1e12 AS censustractandblock,
               coalesce(list_position(texts, taxdelinquencyflag) - 1, len(texts)) AS taxdelinquencyflag
           ),
           calculatedfinishedsquarefeet / nullif(lotsizesquarefeet, 0) AS living_area_prop,
           taxvaluedollarcnt / nullif(taxamount, 0) AS value_ratio,
           structuretaxvaluedollarcnt / nullif(landtaxvaluedollarcnt, 0) AS value_prop
    FROM narrow, seen
)
SELECT dataset, row_id, logerror, coalesce(COLUMNS(* EXCLUDE (dataset, row_id, logerror)), 0)::FLOAT
FROM derived
