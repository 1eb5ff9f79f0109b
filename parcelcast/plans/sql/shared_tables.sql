-- Tables that the other statements build on.
WITH stacked_snapshots AS (
    SELECT 2016 AS snapshot, * FROM properties_2016
    UNION ALL BY NAME
    SELECT 2017 AS snapshot, * FROM properties_2017
),
snapshots AS (
    SELECT unnest(keys),
           if(isnan(COLUMNS(* EXCLUDE (keys, others))), NULL, COLUMNS(* EXCLUDE (keys, others))),
           unnest(others)
    FROM (
        SELECT struct_pack(snapshot, parcelid, file_pos) AS keys,
               struct_pack(regionidcounty, regionidcity, regionidneighborhood, regionidzip, hashottuborspa,
                           fireplaceflag, propertycountylandusecode, propertyzoningdesc, taxdelinquencyflag) AS others,
               * EXCLUDE (snapshot, parcelid, file_pos,
                          regionidcounty, regionidcity, regionidneighborhood, regionidzip, hashottuborspa,
                          fireplaceflag, propertycountylandusecode, propertyzoningdesc, taxdelinquencyflag)
        FROM stacked_snapshots
    )
),
-- One row per parcel and attribute, with the value as text.
snapshot_cells AS (
    FROM (SELECT snapshot, parcelid, file_pos, COLUMNS(* EXCLUDE (snapshot, parcelid, file_pos))::VARCHAR FROM snapshots)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (snapshot, parcelid, file_pos))))
),
double_cells AS (
    SELECT snapshot, parcelid, column_name, TRY_CAST(cell AS DOUBLE) AS number
    FROM snapshot_cells
    WHERE NOT regexp_matches(column_name, '^regionid|flag$|^hashottuborspa$|landusecode$|zoningdesc$')
),
sales AS (
    SELECT batch, txn_id, parcelid, if(isnan(logerror), NULL, logerror) AS logerror, transactiondate
    FROM (SELECT 2016 AS batch, * FROM transactions_2016 UNION ALL BY NAME SELECT 2017 AS batch, * FROM transactions_2017)
),
-- Every sale once per snapshot, with that snapshot's attributes.
sales_on_snapshots AS (
    SELECT s.*, p.parcelid IS NOT NULL AS matched, p.* EXCLUDE (snapshot, parcelid, file_pos),
           year(transactiondate)::INT AS transaction_year, month(transactiondate)::INT AS transaction_month,
           day(transactiondate)::INT AS transaction_day, quarter(transactiondate)::INT AS transaction_quarter
    FROM (SELECT unnest([2016, 2017]) AS snapshot, * FROM sales) s
    LEFT JOIN snapshots p ON p.snapshot = s.snapshot AND p.parcelid = s.parcelid
),
own_year_sales AS (SELECT * EXCLUDE (snapshot) FROM sales_on_snapshots WHERE snapshot = batch),
labelled_sales AS (SELECT * FROM own_year_sales WHERE logerror IS NOT NULL),
-- Every template parcel once per snapshot, with that snapshot's attributes.
listed_parcels AS (
    SELECT t.*, p.parcelid IS NOT NULL AS matched, p.* EXCLUDE (snapshot, parcelid, file_pos)
    FROM (SELECT unnest([2016, 2017]) AS snapshot, parcelid FROM scoring_template) t
    LEFT JOIN snapshots p ON p.snapshot = t.snapshot AND p.parcelid = t.parcelid
),
periods AS (
    SELECT strftime(first_day, '%Y%m') AS period, year(first_day)::INT AS snapshot, first_day
    FROM (SELECT unnest(['2016-10-01', '2016-11-01', '2016-12-01', '2017-10-01', '2017-11-01', '2017-12-01']::DATE[]) AS first_day)
),
with_ratios AS (
    SELECT *,
           calculatedfinishedsquarefeet / nullif(lotsizesquarefeet, 0) AS living_area_prop,
           taxvaluedollarcnt / nullif(taxamount, 0) AS value_ratio,
           structuretaxvaluedollarcnt / nullif(landtaxvaluedollarcnt, 0) AS value_prop,
           taxvaluedollarcnt / nullif(calculatedfinishedsquarefeet, 0) AS per_price,
           landtaxvaluedollarcnt / nullif(lotsizesquarefeet, 0) AS landperprice,
           structuretaxvaluedollarcnt / nullif(taxvaluedollarcnt, 0) AS structtax_ratio,
           landtaxvaluedollarcnt / nullif(taxvaluedollarcnt, 0) AS landtax_ratio
    FROM snapshots
),
filled_by_statistics AS (
    SELECT * REPLACE (
               coalesce(decktypeid, 0) AS decktypeid,
               coalesce(threequarterbathnbr, 0) AS threequarterbathnbr,
               coalesce(finishedfloor1squarefeet, 0) AS finishedfloor1squarefeet,
               coalesce(finishedsquarefeet6, 0) AS finishedsquarefeet6,
               coalesce(finishedsquarefeet12, 0) AS finishedsquarefeet12,
               coalesce(finishedsquarefeet15, 0) AS finishedsquarefeet15,
               coalesce(fips, 0) AS fips,
               coalesce(fireplacecnt, 0) AS fireplacecnt,
               coalesce(fullbathcnt, 0) AS fullbathcnt,
               coalesce(garagecarcnt, 0) AS garagecarcnt,
               coalesce(garagetotalsqft, 0) AS garagetotalsqft,
               coalesce(pooltypeid2, 0) AS pooltypeid2,
               coalesce(unitcnt, 0) AS unitcnt,
               coalesce(numberofstories, 0) AS numberofstories,
               coalesce(poolcnt, 0) AS poolcnt,
               coalesce(poolsizesum, 0) AS poolsizesum,
               coalesce(pooltypeid10, 0) AS pooltypeid10,
               coalesce(yardbuildingsqft17, 0) AS yardbuildingsqft17,
               coalesce(taxdelinquencyyear, 0) AS taxdelinquencyyear,
               coalesce(structuretaxvaluedollarcnt, 0) AS structuretaxvaluedollarcnt,
               coalesce(landtaxvaluedollarcnt, 0) AS landtaxvaluedollarcnt,
               coalesce(hashottuborspa::INT, 0) AS hashottuborspa,
               coalesce(buildingqualitytypeid, (
                   SELECT m.buildingqualitytypeid FROM snapshots m
                   WHERE m.snapshot = r.snapshot AND m.buildingqualitytypeid IS NOT NULL
                   GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
               )) AS buildingqualitytypeid,
               coalesce(calculatedfinishedsquarefeet, avg(calculatedfinishedsquarefeet) OVER whole) AS calculatedfinishedsquarefeet,
               coalesce(lotsizesquarefeet, avg(lotsizesquarefeet) OVER whole) AS lotsizesquarefeet,
               coalesce(roomcnt, avg(roomcnt) OVER whole) AS roomcnt,
               coalesce(taxvaluedollarcnt, avg(taxvaluedollarcnt) OVER whole) AS taxvaluedollarcnt,
               coalesce(living_area_prop, avg(living_area_prop) OVER whole) AS living_area_prop,
               coalesce(value_ratio, avg(value_ratio) OVER whole) AS value_ratio,
               coalesce(value_prop, avg(value_prop) OVER whole) AS value_prop,
               coalesce(per_price, avg(per_price) OVER whole) AS per_price,
               coalesce(landperprice, avg(value_ratio) OVER whole) AS landperprice,
               coalesce(structtax_ratio, avg(value_prop) OVER whole) AS structtax_ratio,
               coalesce(landtax_ratio, avg(per_price) OVER whole) AS landtax_ratio,
               if(file_pos = min(file_pos) OVER whole, 1948, yearbuilt) AS yearbuilt
           ),
           row_number() OVER (PARTITION BY snapshot ORDER BY file_pos) AS pos
    FROM with_ratios r
    WINDOW whole AS (PARTITION BY snapshot)
),
filled_in_order AS (
    SELECT * EXCLUDE (pos, v0, p0, v1, p1)
             REPLACE (coalesce(yearbuilt, v0 + (v1 - v0) * (pos - p0) / (p1 - p0), v0) AS yearbuilt)
    FROM (
        SELECT * REPLACE (
                   last_value(latitude IGNORE NULLS) OVER so_far AS latitude,
                   last_value(longitude IGNORE NULLS) OVER so_far AS longitude,
                   last_value(regionidcounty IGNORE NULLS) OVER so_far AS regionidcounty,
                   last_value(regionidcity IGNORE NULLS) OVER so_far AS regionidcity,
                   last_value(regionidneighborhood IGNORE NULLS) OVER so_far AS regionidneighborhood
               ),
               last_value(yearbuilt IGNORE NULLS) OVER so_far AS v0,
               max(pos) FILTER (yearbuilt IS NOT NULL) OVER so_far AS p0,
               last_value(yearbuilt IGNORE NULLS) OVER to_come AS v1,
               min(pos) FILTER (yearbuilt IS NOT NULL) OVER to_come AS p1
        FROM filled_by_statistics
        WINDOW so_far AS (PARTITION BY snapshot ORDER BY pos), to_come AS (PARTITION BY snapshot ORDER BY pos DESC)
    )
),
cleaned_snapshots AS (
    SELECT *,
           latitude + longitude AS location,
           bedroomcnt + bathroomcnt AS allroomcnt,
           2018 - yearbuilt AS life,
           if(regionidcity IS NULL, NULL, avg(structuretaxvaluedollarcnt) OVER (PARTITION BY snapshot, regionidcity))
               AS n_avg_structuretaxvaluedollarcnt,
           abs(structuretaxvaluedollarcnt - n_avg_structuretaxvaluedollarcnt) / nullif(n_avg_structuretaxvaluedollarcnt, 0)
               AS n_dev_structuretaxvaluedollarcnt
    FROM filled_in_order
),
cleaned_sales AS (
    SELECT s.batch, s.txn_id, s.parcelid, s.logerror, s.matched, p.* EXCLUDE (snapshot, parcelid, file_pos),
           s.transaction_year, s.transaction_month, s.transaction_day, s.transaction_quarter
    FROM own_year_sales s LEFT JOIN cleaned_snapshots p ON p.snapshot = s.batch AND p.parcelid = s.parcelid
),
-- One row per labelled sale and encoded category. Null is a level, written as a text that no value has.
sale_levels AS (
    SELECT batch, txn_id, logerror, transactiondate, coalesce((parcelid % 5 + 5) % 5, 0)::INT AS fold,
           unnest(['city', 'zip', 'neighborhood', 'landuse']) AS category,
           coalesce('=' || unnest([regionidcity::VARCHAR, regionidzip::VARCHAR, regionidneighborhood::VARCHAR,
                                   propertycountylandusecode]), 'null') AS level
    FROM labelled_sales
),
sales_history AS (SELECT period, regionidcity, logerror FROM labelled_sales JOIN periods ON transactiondate < first_day),
-- Each template parcel's median forecast per month, as it is printed.
baseline_forecasts AS (
    SELECT parcelid, period, printf('%.4f', coalesce(nullif(coalesce(city_median, overall_median), 0), 0)) AS forecast
    FROM listed_parcels
    JOIN periods USING (snapshot)
    LEFT JOIN (SELECT period, quantile_disc(logerror, 0.5) AS overall_median FROM sales_history GROUP BY ALL) USING (period)
    LEFT JOIN (SELECT period, regionidcity, quantile_disc(logerror, 0.5) AS city_median FROM sales_history GROUP BY ALL)
        USING (period, regionidcity)
),
-- Delivered lines with their unquoted fields. The list is null where the quoting is broken.
split_lines AS (
    SELECT *,
           line_text = '' OR starts_with(line_text, 'parcelid,') AS skipped,
           CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),)*') THEN [
               if(field IN ('', 'NA', 'NaN'), NULL, field)
               FOR field IN [
                   if(starts_with(raw, '"'), replace(raw[2:-2], '""', '"'), raw)
                   FOR raw IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)
               ]
           ] END AS fields
    FROM (SELECT 'properties' AS delivery, * FROM property_lines UNION ALL SELECT 'sales', * FROM transaction_lines)
),
line_fields AS (
    SELECT *,
           regexp_full_match(field, '[+-]?[0-9]+') AND TRY_CAST(field AS BIGINT) IS NOT NULL AS is_integer,
           regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
               AND coalesce(isfinite(TRY_CAST(field AS DOUBLE)), false) AS is_decimal,
           lower(field) IN ('true', 'false') AS is_boolean,
           regexp_full_match(field, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(field AS DATE) IS NOT NULL AS is_date
    FROM (
        SELECT delivery, line_id, file_name, generate_subscripts(fields, 1) AS place, unnest(fields) AS field
        FROM split_lines
        WHERE NOT skipped AND len(fields) = if(delivery = 'sales', 3, 50)
    )
),
checked_sale_lines AS (
    SELECT l.line_id, l.file_name,
           CASE WHEN skipped THEN 'skipped'
                WHEN f.line_id IS NULL THEN 'bad_field_count'
                ELSE coalesce(['bad_parcelid', 'bad_logerror', 'bad_date'][first_misfit], 'ok') END AS status,
           if(status = 'ok', TRY_CAST(fields[1] AS BIGINT), NULL) AS parcelid,
           if(status = 'ok', TRY_CAST(fields[2] AS DOUBLE), NULL) AS logerror,
           if(status = 'ok', TRY_CAST(fields[3] AS DATE), NULL) AS transactiondate
    FROM split_lines l
    LEFT JOIN (
        SELECT line_id, min(place) FILTER (field IS NOT NULL AND NOT [is_integer, is_decimal, is_date][place]) AS first_misfit
        FROM line_fields WHERE delivery = 'sales' GROUP BY line_id
    ) f ON f.line_id = l.line_id
    WHERE delivery = 'sales'
),
placed_cities AS (
    SELECT city, lon, lat, coalesce(lon BETWEEN -10 AND 30 AND lat BETWEEN 35 AND 60, false) AS selected, metrics
    FROM city_metrics JOIN city_coords USING (city)
)
