SELECT * FROM popular_cities
