SELECT * FROM placed_cities
