WITH sides AS (
    SELECT unnest([2016, 2017]) AS compared, true AS trains, batch AS snapshot, parcelid FROM labelled_sales
    UNION ALL
    SELECT snapshot, false, snapshot, parcelid FROM listed_parcels
),
shares AS (
    SELECT compared AS snapshot, column_name, trains,
           count_if(trains) OVER so_far / nullif(count_if(trains) OVER whole, 0) AS train_share,
           count_if(NOT trains) OVER so_far / nullif(count_if(NOT trains) OVER whole, 0) AS score_share
    FROM sides JOIN double_cells USING (snapshot, parcelid)
    WHERE number IS NOT NULL
    WINDOW whole AS (PARTITION BY compared, column_name), so_far AS (whole ORDER BY number)
)
SELECT snapshot, column_name, count(*) FILTER (trains) AS n_train_known, count(*) FILTER (NOT trains) AS n_score_known,
       1 - n_train_known / (SELECT count(*) FROM labelled_sales) AS train_missing_fraction,
       1 - n_score_known / (SELECT count(*) FROM scoring_template) AS score_missing_fraction,
       max(abs(train_share - score_share)) AS distance
FROM (SELECT DISTINCT snapshot, column_name FROM double_cells) LEFT JOIN shares USING (snapshot, column_name)
GROUP BY snapshot, column_name
