SELECT snapshot, parcelid, regionidcity,
       if(regionidcity IS NULL, NULL, avg(structuretaxvaluedollarcnt) OVER (PARTITION BY snapshot, regionidcity)) AS city_mean,
       abs(structuretaxvaluedollarcnt - city_mean) / nullif(city_mean, 0) AS deviation
FROM snapshots
