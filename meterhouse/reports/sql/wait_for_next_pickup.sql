WITH dropoffs AS (
    SELECT DOLocationID, date_trunc('second', tpep_dropoff_datetime) AS dropoff
    FROM kept_trips
    WHERE DOLocationID IS NOT NULL
),
pickups AS (SELECT DISTINCT PULocationID, date_trunc('second', tpep_pickup_datetime) AS pickup FROM kept_trips)
SELECT DOLocationID, hour(dropoff)::INTEGER AS dropoff_hour, count(*) AS n_dropoffs, count(pickup) AS n_waits,
       avg(date_diff('second', dropoff, pickup)) AS avg_wait_seconds,
       max(date_diff('second', dropoff, pickup)) AS max_wait_seconds
FROM dropoffs ASOF LEFT JOIN pickups ON DOLocationID = PULocationID AND dropoff < pickup
GROUP BY ALL
