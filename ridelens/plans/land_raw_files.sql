SELECT * FROM ride_landing
