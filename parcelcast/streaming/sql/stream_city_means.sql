SELECT regionidcity, count(*) AS n_parcels, count(*) FILTER (snapshot = 2017) AS n_from_2017,
       avg(coalesce(structuretaxvaluedollarcnt, 0)) AS city_mean
FROM (FROM snapshots QUALIFY snapshot = max(snapshot) OVER (PARTITION BY parcelid))
WHERE regionidcity IS NOT NULL
GROUP BY regionidcity
