SELECT dim, selected, metric_name, count(value) AS n_values,
       min(value) AS min_value, avg(value) AS mean_value, max(value) AS max_value
FROM (SELECT *, if(isnan(metrics[dim]), NULL, metrics[dim]) AS value FROM placed_cities JOIN metric_names ON dim >= 1)
GROUP BY dim, selected, metric_name
