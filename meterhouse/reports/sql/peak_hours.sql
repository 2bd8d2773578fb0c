SELECT pickup_hour, count(*) AS trip_count
FROM kept_trips
GROUP BY ALL
ORDER BY trip_count DESC, pickup_hour
LIMIT 5
