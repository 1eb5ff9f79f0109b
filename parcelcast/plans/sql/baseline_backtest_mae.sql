WITH forecasts AS (
    SELECT strftime(transactiondate, '%Y%m') AS period, logerror,
           coalesce(quantile_disc(logerror, 0.5) OVER everywhere, 0) AS overall,
           if(regionidcity IS NULL, NULL, quantile_disc(logerror, 0.5) OVER in_city) AS city
    FROM labelled_sales
    WHERE transactiondate IS NOT NULL
    WINDOW everywhere AS (ORDER BY 12 * transaction_year + transaction_month RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           in_city AS (PARTITION BY regionidcity
                       ORDER BY 12 * transaction_year + transaction_month RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT period, count(*) AS n_sales, avg(abs(logerror)) AS mae_zero, avg(abs(logerror - overall)) AS mae_overall,
       avg(abs(logerror - coalesce(city, overall))) AS mae_city
FROM forecasts
GROUP BY period
