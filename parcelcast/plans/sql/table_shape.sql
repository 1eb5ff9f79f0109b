SELECT 'properties_2016' AS table_name, count(*) AS n_rows,
       (SELECT count(*) FROM (DESCRIBE properties_2016))::INT AS n_columns, count(DISTINCT parcelid) AS n_parcels
FROM properties_2016
UNION ALL
SELECT 'properties_2017', count(*), (SELECT count(*) FROM (DESCRIBE properties_2017))::INT, count(DISTINCT parcelid)
FROM properties_2017
UNION ALL
SELECT 'transactions_2016', count(*), (SELECT count(*) FROM (DESCRIBE transactions_2016))::INT, count(DISTINCT parcelid)
FROM transactions_2016
UNION ALL
SELECT 'transactions_2017', count(*), (SELECT count(*) FROM (DESCRIBE transactions_2017))::INT, count(DISTINCT parcelid)
FROM transactions_2017
UNION ALL
SELECT 'scoring_template', count(*), (SELECT count(*) FROM (DESCRIBE scoring_template))::INT, count(DISTINCT parcelid)
FROM scoring_template
