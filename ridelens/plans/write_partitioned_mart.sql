SELECT * FROM ride_mart
