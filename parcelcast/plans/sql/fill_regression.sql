WITH lines AS (
    SELECT snapshot, regr_slope(taxamount, taxvaluedollarcnt) AS slope, regr_intercept(taxamount, taxvaluedollarcnt) AS intercept
    FROM filled_by_statistics
    WHERE taxamount IS NOT NULL
    GROUP BY snapshot
    HAVING count(DISTINCT taxvaluedollarcnt) > 1
)
SELECT snapshot, parcelid, coalesce(p.taxamount, intercept + slope * taxvaluedollarcnt) AS taxamount,
       p.taxamount IS NULL AND slope IS NOT NULL AS filled
FROM filled_by_statistics p LEFT JOIN lines USING (snapshot)
