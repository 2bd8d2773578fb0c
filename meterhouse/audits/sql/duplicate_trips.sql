SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
       PULocationID, DOLocationID, payment_type, fare_amount, tip_amount, total_amount,
       count(*) AS n_copies, count(DISTINCT (src_year, src_month)) AS n_files
FROM trips
GROUP BY ALL
HAVING count(*) > 1
