-- The region is a box with a V-shaped notch in its northern side.
WITH zoned AS (
    SELECT snapshot, parcelid, taxvaluedollarcnt,
           CASE WHEN longitude IS NULL OR latitude IS NULL THEN 'unplaced'
                WHEN longitude BETWEEN -127700000 AND -127200000 AND latitude >= 36600000
                     AND 5 * (latitude - 36900000) <= 4 * abs(longitude + 127450000) THEN 'inside'
                ELSE 'outside' END AS zone
    FROM snapshots
),
sold AS (SELECT batch AS snapshot, parcelid, count(*) AS n, sum(abs(logerror)) AS total FROM labelled_sales GROUP BY ALL)
SELECT snapshot, zone, count(*) AS n_parcels, avg(taxvaluedollarcnt) AS mean_tax_value,
       coalesce(sum(n), 0)::BIGINT AS n_sales, sum(total) / sum(n) AS mean_abs_error
FROM zoned LEFT JOIN sold USING (snapshot, parcelid)
GROUP BY snapshot, zone
