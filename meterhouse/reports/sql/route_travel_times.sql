SELECT PULocationID, DOLocationID, count(*) AS trip_count,
       quantile_cont(trip_duration_minutes, 0.5) AS median_minutes,
       quantile_cont(trip_duration_minutes, 0.9) AS p90_minutes,
       quantile_cont(trip_distance, 0.5) FILTER (isfinite(trip_distance)) AS median_distance
FROM kept_trips
WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
GROUP BY ALL
