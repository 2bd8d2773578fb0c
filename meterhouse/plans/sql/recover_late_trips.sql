SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
       PULocationID, DOLocationID, payment_type, fare_amount, tip_amount, total_amount,
       min(lateness)::INTEGER AS months_late
FROM (
    SELECT *, 12 * (src_year - year(tpep_pickup_datetime)) + src_month - month(tpep_pickup_datetime) AS lateness
    FROM trips
    WHERE fare_amount > 0 AND trip_distance > 0 AND tpep_dropoff_datetime > tpep_pickup_datetime
) sound
SEMI JOIN (SELECT DISTINCT src_year, src_month FROM trips) files
    ON files.src_year = year(tpep_pickup_datetime) AND files.src_month = month(tpep_pickup_datetime)
WHERE lateness >= 0
GROUP BY ALL
HAVING count(*) FILTER (lateness = 0) = 0
