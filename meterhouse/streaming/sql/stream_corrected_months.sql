SELECT tpep_pickup_datetime::DATE AS pickup_date, revision,
       count(*) AS trip_count, round(sum(total_amount), 2) AS revenue
FROM kept_deliveries
WHERE in_force AND NOT is_first
GROUP BY ALL
