WITH candidates AS (
    SELECT COLUMNS(* EXCLUDE (batch, txn_id, parcelid, logerror, transactiondate, matched))::VARCHAR
    FROM labelled_sales
    WHERE batch = 2016 AND coalesce(transactiondate < DATE '2016-09-15', true)
),
screened AS (
    SELECT column_name, count(*) - count(cell) AS n_missing, count(DISTINCT cell) AS n_distinct,
           100 * n_missing > 98 * count(*) AS sparse,
           n_distinct = 1 AS constant,
           NOT (sparse OR constant) AND column_name != 'propertyzoningdesc' AS selected,
           selected AND count(DISTINCT [cell]) < 1000 AND NOT regexp_matches(column_name, 'sqft|cnt|nbr|number') AS categorical
    FROM candidates UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name
),
places AS (SELECT row_number() OVER () AS place, column_name FROM (DESCRIBE FROM candidates))
SELECT column_name, n_missing, n_distinct, sparse, constant, selected,
       if(selected, row_number() OVER (PARTITION BY selected ORDER BY place) - 1, NULL)::INT AS feature_index, categorical
FROM screened JOIN places USING (column_name)
