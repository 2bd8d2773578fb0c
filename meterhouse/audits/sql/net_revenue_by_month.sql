SELECT pickup_year, pickup_month, count(*) AS trip_count, round(sum(total_amount), 2) AS revenue,
       count(*) FILTER (copy > 1) AS n_repeats,
       count(*) FILTER (copy = 1 AND is_refunded) AS n_refunded,
       count(*) FILTER (copy = 1 AND NOT is_refunded) AS net_trips,
       round(sum(total_amount) FILTER (copy = 1 AND NOT is_refunded), 2) AS net_revenue
FROM (
    SELECT *,
           row_number() OVER (
               PARTITION BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, fare_amount
               ORDER BY total_amount DESC NULLS LAST
           ) AS copy,
           EXISTS (
               FROM trips r
               WHERE r.fare_amount < 0 AND -r.fare_amount = k.fare_amount
                 AND r.tpep_pickup_datetime = k.tpep_pickup_datetime
                 AND r.tpep_dropoff_datetime = k.tpep_dropoff_datetime
                 AND r.VendorID IS NOT DISTINCT FROM k.VendorID
                 AND r.PULocationID IS NOT DISTINCT FROM k.PULocationID
                 AND r.DOLocationID IS NOT DISTINCT FROM k.DOLocationID
           ) AS is_refunded
    FROM kept_trips k
)
GROUP BY pickup_year, pickup_month
