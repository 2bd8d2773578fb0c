WITH taken AS (
    SELECT *, trip_distance / (trip_duration_minutes / 60) AS speed
    FROM kept_trips
    WHERE PULocationID IS NOT NULL AND isfinite(fare_amount) AND isfinite(trip_distance) AND trip_duration_minutes > 0
),
all_day AS (SELECT PULocationID, median(speed) AS zone_speed FROM taken GROUP BY ALL)
SELECT PULocationID, pickup_hour, count(*) AS trip_count, median(speed) AS median_speed_mph,
       median(fare_amount / trip_distance) AS median_revenue_per_mile, median(speed) / max(zone_speed) AS speed_index
FROM taken JOIN all_day USING (PULocationID)
GROUP BY ALL
