WITH pickups AS (
    SELECT PULocationID, tpep_pickup_datetime AS pickup,
           pickup > lag(pickup) OVER (PARTITION BY PULocationID ORDER BY pickup) + INTERVAL 30 MINUTES AS after_pause
    FROM kept_trips
    WHERE PULocationID IS NOT NULL
)
SELECT PULocationID, min(pickup) AS first_pickup, max(pickup) AS last_pickup, count(*) AS trip_count
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY PULocationID ORDER BY pickup) AS spell FROM pickups)
GROUP BY PULocationID, spell
