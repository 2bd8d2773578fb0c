-- Every raw row with the list of its faults.
SELECT *, list_filter([
    CASE WHEN (fare_amount > 0) IS NOT TRUE THEN 'fare' END,
    CASE WHEN (trip_distance > 0) IS NOT TRUE THEN 'distance' END,
    CASE WHEN tpep_pickup_datetime IS NULL THEN 'no_pickup' END,
    CASE WHEN tpep_dropoff_datetime IS NULL THEN 'no_dropoff' END,
    CASE WHEN tpep_dropoff_datetime <= tpep_pickup_datetime THEN 'time_order' END,
    CASE WHEN year(tpep_pickup_datetime) <> src_year OR month(tpep_pickup_datetime) <> src_month THEN 'wrong_month' END
], lambda fault: fault IS NOT NULL) AS faults
FROM trips
