SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (status = 'skipped') AS n_skipped,
       count(*) FILTER (status = 'ok') AS n_loaded,
       count(*) FILTER (status NOT IN ('skipped', 'ok')) AS n_rejected,
       min(transactiondate) AS first_date, max(transactiondate) AS last_date
FROM checked_sale_lines
GROUP BY file_name
