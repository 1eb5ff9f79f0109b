SELECT regionidcity, strftime(transactiondate, '%Y%m') AS period, count(*) AS n_sales, avg(logerror) AS mean_error,
       avg(abs(logerror)) AS mean_abs_error, count(*) FILTER (abs(logerror) >= 2) AS n_outliers
FROM labelled_sales
WHERE batch = 2017 AND transactiondate IS NOT NULL
GROUP BY regionidcity, period
