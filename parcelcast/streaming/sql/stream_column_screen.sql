WITH cells AS (
    FROM (
        SELECT COLUMNS(* EXCLUDE (batch, txn_id, parcelid, logerror, matched, transactiondate,
                                  transaction_year, transaction_month, transaction_day, transaction_quarter))::VARCHAR
        FROM labelled_sales
        WHERE batch = 2017
    )
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(*) AS n_rows, count(*) - count(cell) AS n_missing,
       100 * n_missing > 98 * n_rows AS sparse, count(DISTINCT cell) = 1 AS constant
FROM cells
GROUP BY column_name
