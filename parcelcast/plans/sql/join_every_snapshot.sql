SELECT * EXCLUDE (transactiondate) FROM sales_on_snapshots
