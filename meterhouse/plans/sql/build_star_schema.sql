SELECT VendorID, payment_type, PULocationID, DOLocationID, pickup_month, pickup_hour, pickup_weekday,
       passenger_count, trip_distance, trip_duration_minutes, fare_amount, tip_amount, total_amount, pickup_year
FROM kept_trips
