SELECT pickup_year, pickup_month,
       CASE VendorID WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'VeriFone Inc' ELSE 'Unknown' END
           AS vendor_name,
       payment_type, count(*) AS trip_count, count(*) / max(service_days) AS trips_per_day,
       count(*) FILTER (PULocationID = DOLocationID) AS same_zone_trips, round(sum(total_amount), 2) AS revenue
FROM (
    SELECT *, count(DISTINCT tpep_pickup_datetime::DATE) OVER (PARTITION BY pickup_year, pickup_month) AS service_days
    FROM kept_trips
)
GROUP BY ALL
