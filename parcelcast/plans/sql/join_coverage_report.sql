SELECT batch, count(*) AS n_sales,
       count(*) FILTER (parcelid IS NULL) AS n_no_parcel,
       count(parcelid) FILTER (NOT matched) AS n_unmatched,
       count(parcelid) FILTER (parcelid NOT IN (SELECT parcelid FROM scoring_template)) AS n_unlisted,
       count(*) FILTER (logerror IS NULL) AS n_no_label,
       count(*) FILTER (transactiondate IS NULL) AS n_no_date,
       count(*) FILTER (transaction_year != batch) AS n_other_year,
       count(*) - count(DISTINCT (parcelid, logerror, transactiondate)) AS n_repeats,
       max(sales_of_parcel) AS max_sales_per_parcel
FROM (SELECT *, count(parcelid) OVER (PARTITION BY batch, parcelid) AS sales_of_parcel FROM own_year_sales)
GROUP BY batch
