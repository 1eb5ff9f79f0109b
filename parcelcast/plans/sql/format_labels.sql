SELECT city, dim, metric_name || ' / ' || city || ' : ' || format('{:,.2f}', metrics[dim]) AS label
FROM city_metrics JOIN metric_names ON dim BETWEEN 1 AND len(metrics)
WHERE city IS NOT NULL AND NOT isnan(metrics[dim])
