SELECT tpep_pickup_datetime::DATE AS pickup_date, PULocationID,
       count(*) AS trip_count, round(sum(total_amount), 2) AS revenue
FROM kept_deliveries
WHERE in_force
GROUP BY ALL
