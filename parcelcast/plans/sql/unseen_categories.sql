WITH levels AS (
    SELECT snapshot,
           unnest(['heatingtypeid', 'regionidcity', 'regionidzip', 'regionidneighborhood', 'propertycountylandusecode'])
               AS column_name,
           unnest([heatingtypeid::VARCHAR, regionidcity::VARCHAR, regionidzip::VARCHAR, regionidneighborhood::VARCHAR,
                   propertycountylandusecode]) AS level
    FROM (FROM listed_parcels UNION ALL BY NAME FROM labelled_sales WHERE batch = 2016)
),
-- The rows without a snapshot are the sales.
marked AS (SELECT *, NOT bool_or(snapshot IS NULL) OVER (PARTITION BY column_name, level) AS unseen FROM levels)
SELECT snapshot, column_name, count(DISTINCT [level]) AS n_levels,
       count(DISTINCT [level]) FILTER (unseen) AS n_unseen_levels, count(*) FILTER (unseen) AS n_unseen_parcels
FROM marked
WHERE snapshot IS NOT NULL
GROUP BY snapshot, column_name
