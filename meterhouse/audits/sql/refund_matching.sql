SELECT *, least(n_refunds, n_charges) AS n_matched, greatest(n_refunds - n_charges, 0) AS n_orphans
FROM (
    SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID,
           abs(fare_amount) AS amount,
           count(*) FILTER (fare_amount < 0) AS n_refunds, count(*) FILTER (fare_amount > 0) AS n_charges
    FROM trips
    WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AND isfinite(fare_amount)
    GROUP BY ALL
)
WHERE n_refunds > 0
