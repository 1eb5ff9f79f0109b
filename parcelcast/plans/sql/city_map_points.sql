SELECT city, [lon, lat] || coalesce(metrics, []) AS point FROM placed_cities
