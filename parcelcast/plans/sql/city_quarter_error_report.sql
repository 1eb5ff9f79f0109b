WITH city_means AS (
    SELECT snapshot AS batch, regionidcity, avg(coalesce(structuretaxvaluedollarcnt, 0)) AS city_mean
    FROM snapshots
    GROUP BY snapshot, regionidcity
)
SELECT regionidcity, transaction_year, transaction_quarter, count(*) AS n_sales, avg(abs(logerror)) AS mean_abs_error,
       avg(abs(coalesce(structuretaxvaluedollarcnt, 0) - city_mean) / nullif(city_mean, 0)) AS mean_deviation
FROM own_year_sales LEFT JOIN city_means USING (batch, regionidcity)
GROUP BY regionidcity, transaction_year, transaction_quarter
