SELECT parcelid,
       avg(logerror) FILTER (period = '201610') AS m201610,
       avg(logerror) FILTER (period = '201611') AS m201611,
       avg(logerror) FILTER (period = '201612') AS m201612,
       avg(logerror) FILTER (period = '201710') AS m201710,
       avg(logerror) FILTER (period = '201711') AS m201711,
       avg(logerror) FILTER (period = '201712') AS m201712,
       count(logerror) AS n_sales
FROM scoring_template
LEFT JOIN (SELECT parcelid, logerror, period FROM sales JOIN periods ON period = strftime(transactiondate, '%Y%m')) USING (parcelid)
GROUP BY parcelid
