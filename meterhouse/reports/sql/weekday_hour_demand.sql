WITH week AS (
    SELECT (slot // 24 + 1)::INTEGER AS pickup_weekday, (slot % 24)::INTEGER AS pickup_hour FROM range(168) t (slot)
),
dates AS (
    SELECT pickup_weekday, count(DISTINCT tpep_pickup_datetime::DATE) AS n_dates FROM kept_trips GROUP BY ALL
)
SELECT pickup_weekday, pickup_hour, count(fare_amount) AS trip_count,
       count(fare_amount) / max(n_dates) AS trips_per_day,
       avg(fare_amount) AS avg_fare, avg(trip_duration_minutes) AS avg_minutes
FROM week
LEFT JOIN dates USING (pickup_weekday)
LEFT JOIN kept_trips USING (pickup_weekday, pickup_hour)
GROUP BY ALL
