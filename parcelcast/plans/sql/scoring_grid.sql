SELECT parcelid, period, snapshot,
       year(first_day)::INT AS transaction_year, month(first_day)::INT AS transaction_month,
       day(first_day)::INT AS transaction_day, quarter(first_day)::INT AS transaction_quarter,
       l.* EXCLUDE (snapshot, parcelid)
FROM listed_parcels l JOIN periods USING (snapshot)
