WITH totals AS (SELECT category, level, sum(logerror) AS s, count(*) AS n FROM sale_levels GROUP BY category, level),
wanted AS (
    SELECT snapshot, parcelid, unnest(['city', 'zip', 'neighborhood', 'landuse']) AS category,
           coalesce('=' || unnest([regionidcity::VARCHAR, regionidzip::VARCHAR, regionidneighborhood::VARCHAR,
                                   propertycountylandusecode]), 'null') AS level
    FROM listed_parcels
),
encoded AS (
    SELECT snapshot, parcelid, category,
           (coalesce(s, 0) + 20 * (SELECT coalesce(avg(logerror), 0) FROM sales)) / (coalesce(n, 0) + 20) AS value
    FROM wanted LEFT JOIN totals USING (category, level)
)
SELECT snapshot, parcelid,
       max(value) FILTER (category = 'city') AS city_enc,
       max(value) FILTER (category = 'zip') AS zip_enc,
       max(value) FILTER (category = 'neighborhood') AS neighborhood_enc,
       max(value) FILTER (category = 'landuse') AS landuse_enc
FROM encoded
GROUP BY snapshot, parcelid
