SELECT pickup_month, count(*) AS trip_count
FROM kept_trips
GROUP BY ALL
ORDER BY ALL
