SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
       PULocationID, DOLocationID, payment_type, fare_amount, tip_amount, total_amount,
       surcharge_amount, tolls_amount, rate_code, store_and_fwd_flag, meter_note, src_year, src_month,
       trip_duration_minutes
FROM kept_trips
