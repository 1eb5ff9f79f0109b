SELECT city, dim, metric_name, metrics[dim] AS value FROM city_metrics JOIN metric_names ON dim >= 1
