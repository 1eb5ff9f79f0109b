WITH encoded AS (
    SELECT batch, txn_id, fold, category,
           (coalesce(sum(logerror) OVER same_level, 0) + 20 * coalesce(avg(logerror) OVER any_level, 0))
               / (count(logerror) OVER same_level + 20) AS value
    FROM sale_levels
    WINDOW same_level AS (PARTITION BY category, level ORDER BY fold
                          ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP),
           any_level AS (PARTITION BY category ORDER BY fold
                         ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP)
)
SELECT batch, txn_id, fold,
       max(value) FILTER (category = 'city') AS city_enc,
       max(value) FILTER (category = 'zip') AS zip_enc,
       max(value) FILTER (category = 'neighborhood') AS neighborhood_enc,
       max(value) FILTER (category = 'landuse') AS landuse_enc
FROM encoded
GROUP BY batch, txn_id, fold
