-- The two ratios, rounded half up from their shortest decimal form. Huge values have no cents to lose.
SELECT *,
       if(per_mile < 1e15, round(per_mile::VARCHAR::DECIMAL(38, 20), 2)::VARCHAR::DOUBLE, per_mile) AS revenue_per_mile,
       if(speed < 1e15, round(speed::VARCHAR::DECIMAL(38, 20), 2)::VARCHAR::DOUBLE, speed) AS avg_speed_mph
FROM (
    SELECT *, fare_amount / trip_distance AS per_mile,
           CASE WHEN trip_duration_minutes > 0 THEN trip_distance / (trip_duration_minutes / 60) END AS speed
    FROM kept_trips
)
