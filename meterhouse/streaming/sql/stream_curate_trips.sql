SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
       PULocationID, DOLocationID, payment_type, fare_amount, tip_amount, total_amount,
       trip_duration_minutes, pickup_year, pickup_month, pickup_hour, pickup_weekday,
       revenue_per_mile, avg_speed_mph
FROM curated_trips
