WITH header AS (
    SELECT row_number() OVER () AS place, column_name FROM (DESCRIBE SELECT * EXCLUDE (file_pos) FROM properties_2016)
)
SELECT file_name, column_name,
       CASE WHEN count(*) FILTER (is_integer) = count(*) THEN 'bigint'
            WHEN count(*) FILTER (is_decimal) = count(field) THEN 'double'
            WHEN count(*) FILTER (is_boolean) = count(field) THEN 'boolean'
            ELSE 'string' END AS inferred_type,
       count(field) AS n_values, count(*) - count(field) AS n_missing
FROM line_fields JOIN header USING (place)
WHERE delivery = 'properties'
GROUP BY file_name, column_name
