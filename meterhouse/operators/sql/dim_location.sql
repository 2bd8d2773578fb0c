SELECT DISTINCT PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id
FROM kept_trips
