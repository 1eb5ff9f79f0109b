WITH encoded AS (
    SELECT batch, txn_id, category,
           (coalesce(sum(logerror) OVER same_level, 0) + 20 * coalesce(avg(logerror) OVER any_level, 0))
               / (count(logerror) OVER same_level + 20) AS value
    FROM sale_levels
    WHERE transactiondate IS NOT NULL
    WINDOW same_level AS (PARTITION BY category, level ORDER BY transactiondate
                          RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING),
           any_level AS (PARTITION BY category ORDER BY transactiondate
                         RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT batch, txn_id,
       max(value) FILTER (category = 'city') AS city_enc,
       max(value) FILTER (category = 'zip') AS zip_enc,
       max(value) FILTER (category = 'neighborhood') AS neighborhood_enc,
       max(value) FILTER (category = 'landuse') AS landuse_enc
FROM encoded
GROUP BY batch, txn_id
