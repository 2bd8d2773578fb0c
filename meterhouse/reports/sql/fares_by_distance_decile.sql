SELECT decile, count(*) AS trip_count, min(trip_distance) AS min_distance, max(trip_distance) AS max_distance,
       avg(fare_amount) AS avg_fare, sum(fare_amount) / sum(trip_distance) AS revenue_per_mile
FROM (
    SELECT *, (1 + 10 * (rank() OVER (ORDER BY trip_distance) - 1) // count(*) OVER ())::INTEGER AS decile
    FROM kept_trips
    WHERE isfinite(fare_amount) AND isfinite(trip_distance)
)
GROUP BY ALL
