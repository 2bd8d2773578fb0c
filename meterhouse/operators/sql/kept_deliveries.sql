-- The rows of all files that pass cleaning, with their duration and date parts.
SELECT *,
       date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 60 AS trip_duration_minutes,
       year(tpep_pickup_datetime)::INTEGER AS pickup_year,
       month(tpep_pickup_datetime)::INTEGER AS pickup_month,
       hour(tpep_pickup_datetime)::INTEGER AS pickup_hour,
       (dayofweek(tpep_pickup_datetime) + 1)::INTEGER AS pickup_weekday
FROM deliveries
WHERE fare_amount > 0 AND trip_distance > 0 AND tpep_dropoff_datetime > tpep_pickup_datetime
  AND year(tpep_pickup_datetime) = src_year AND month(tpep_pickup_datetime) = src_month
