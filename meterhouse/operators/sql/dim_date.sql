SELECT DISTINCT tpep_pickup_datetime AS pickup_datetime, pickup_month, pickup_hour, pickup_weekday
FROM kept_trips
