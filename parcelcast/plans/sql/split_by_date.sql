SELECT txn_id, if(transactiondate >= DATE '2016-09-15', 'valid', 'train') AS split, parcelid, logerror,
       transaction_year, transaction_month, transaction_day, transaction_quarter,
       * EXCLUDE (batch, txn_id, parcelid, logerror, transactiondate,
                  transaction_year, transaction_month, transaction_day, transaction_quarter)
FROM own_year_sales
WHERE batch = 2016
