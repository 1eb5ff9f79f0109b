SELECT * EXCLUDE (transactiondate) FROM own_year_sales
