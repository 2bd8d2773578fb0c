SELECT src_year AS pickup_year, src_month AS pickup_month, backfilled, count(*) AS trip_count,
       sum(passenger_count)::BIGINT AS passengers, round(sum(total_amount), 2) AS revenue
FROM (
    SELECT src_year, src_month, false AS backfilled, total_amount, passenger_count FROM kept_trips
    UNION ALL
    SELECT src_year, src_month, true, total_amount,
           CASE WHEN try_cast(passenger_count AS INTEGER) = passenger_count THEN try_cast(passenger_count AS INTEGER) END
    FROM legacy_trips ANTI JOIN trips USING (src_year, src_month)
    WHERE fare_amount > 0 AND trip_distance > 0 AND tpep_dropoff_datetime > tpep_pickup_datetime
      AND year(tpep_pickup_datetime) = src_year AND month(tpep_pickup_datetime) = src_month
)
GROUP BY ALL
