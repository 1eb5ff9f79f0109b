WITH cells AS (
    FROM (SELECT COLUMNS(* EXCLUDE (batch, txn_id, parcelid, logerror, matched))::VARCHAR FROM cleaned_sales WHERE logerror IS NOT NULL)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, (count(*) - count(cell)) / count(*) AS missing_fraction,
       missing_fraction > 0.98 AS sparse,
       count(DISTINCT cell) = 1 AS constant,
       column_name IN ('propertyzoningdesc', 'transaction_day', 'transaction_year', 'calculatedbathnbr',
                       'finishedsquarefeet50', 'censustractandblock', 'assessmentyear', 'threequarterbathnbr') AS excluded,
       NOT (sparse OR constant OR excluded) AS selected,
       selected AND count(DISTINCT [cell]) < 1000
           AND NOT regexp_matches(column_name, 'sqft|cnt|nbr|living_area_prop|value_prop|ratio|per_price|life|yearbuilt')
           AS categorical
FROM cells
GROUP BY column_name
