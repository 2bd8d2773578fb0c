WITH versions AS (
    SELECT *, dense_rank() OVER (PARTITION BY src_year, src_month ORDER BY NOT is_first, revision) AS version
    FROM deliveries
),
files AS (SELECT DISTINCT src_year, src_month, revision, version FROM versions WHERE NOT is_first)
SELECT files.src_year, files.src_month, files.revision,
       VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
       PULocationID, DOLocationID, payment_type, fare_amount, tip_amount, total_amount,
       sum(if(v.version = files.version, 1, -1))::BIGINT AS delta
FROM files
JOIN versions v ON v.src_year = files.src_year AND v.src_month = files.src_month
                AND v.version IN (files.version, files.version - 1)
GROUP BY ALL
HAVING delta <> 0
