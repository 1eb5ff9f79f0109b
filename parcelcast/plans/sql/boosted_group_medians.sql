WITH RECURSIVE labelled AS (
    SELECT logerror, coalesce(transactiondate >= DATE '2016-09-15', false) AS validates,
           [bedroomcnt::VARCHAR, regionidcity::VARCHAR, propertylandusetypeid::VARCHAR, taxdelinquencyflag] AS levels
    FROM labelled_sales
    WHERE batch = 2016
),
boosted AS (
    SELECT 0 AS iteration, *, quantile_disc(logerror, 0.5) FILTER (NOT validates) OVER () AS prediction FROM labelled
    UNION ALL
    SELECT iteration + 1, logerror, validates, levels,
           prediction + 0.5 * coalesce(
               quantile_disc(logerror - prediction, 0.5) FILTER (NOT validates) OVER (PARTITION BY levels[iteration % 4 + 1]), 0)
    FROM boosted
    WHERE iteration < 12
)
SELECT iteration,
       if(iteration = 0, NULL, ['bedroomcnt', 'regionidcity', 'propertylandusetypeid', 'taxdelinquencyflag'][(iteration - 1) % 4 + 1])
           AS column_name,
       avg(abs(logerror - prediction)) FILTER (NOT validates) AS train_mae,
       avg(abs(logerror - prediction)) FILTER (validates) AS valid_mae
FROM boosted
GROUP BY iteration
