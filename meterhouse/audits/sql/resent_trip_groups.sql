WITH RECURSIVE records AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY pickup, dropoff) AS id
    FROM (
        SELECT VendorID, PULocationID, DOLocationID, trip_distance, fare_amount,
               tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff, count(*) AS copies
        FROM kept_trips
        GROUP BY ALL
    )
),
links AS MATERIALIZED (
    SELECT a.id AS source, b.id AS target
    FROM records a
    JOIN records b ON a.VendorID IS NOT DISTINCT FROM b.VendorID
                  AND a.PULocationID IS NOT DISTINCT FROM b.PULocationID
                  AND a.DOLocationID IS NOT DISTINCT FROM b.DOLocationID
                  AND a.trip_distance = b.trip_distance AND a.fare_amount = b.fare_amount
    WHERE abs(epoch_us(a.pickup) - epoch_us(b.pickup)) <= 60000000
      AND abs(epoch_us(a.dropoff) - epoch_us(b.dropoff)) <= 60000000
),
reached (origin, id) AS (
    SELECT id, id FROM records ANTI JOIN links ON source = id AND target < id
    UNION
    SELECT origin, target FROM reached JOIN links ON source = id
)
SELECT VendorID, PULocationID, DOLocationID, trip_distance, fare_amount,
       min(pickup) AS first_pickup, arg_min(dropoff, id) AS first_dropoff, max(pickup) AS last_pickup,
       sum(copies)::BIGINT AS n_records
FROM records JOIN (SELECT id, min(origin) AS origin FROM reached GROUP BY id) USING (id)
GROUP BY origin, VendorID, PULocationID, DOLocationID, trip_distance, fare_amount
HAVING sum(copies) > 1
