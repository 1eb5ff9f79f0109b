SELECT *,
       year(transactiondate)::INT AS transaction_year, month(transactiondate)::INT AS transaction_month,
       day(transactiondate)::INT AS transaction_day, quarter(transactiondate)::INT AS transaction_quarter
FROM checked_sale_lines
WHERE status != 'skipped'
