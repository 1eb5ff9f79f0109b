SELECT period, count(*) AS n_sales, count(forecast) AS n_forecast, avg(abs(logerror - forecast::DOUBLE)) AS mae,
       avg(abs(logerror)) FILTER (forecast IS NOT NULL) AS mae_zero
FROM (SELECT parcelid, logerror, period FROM labelled_sales JOIN periods ON period = strftime(transactiondate, '%Y%m'))
LEFT JOIN baseline_forecasts USING (parcelid, period)
GROUP BY period
