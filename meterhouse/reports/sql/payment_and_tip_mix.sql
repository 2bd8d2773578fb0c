SELECT pickup_year, pickup_month, payment_type, count(*) AS trip_count,
       count(*) / sum(count(*)) OVER (PARTITION BY pickup_year, pickup_month) AS trip_share,
       avg((tip_amount > 0)::INTEGER) FILTER (isfinite(tip_amount)) AS tipped_share,
       sum(tip_amount) FILTER (isfinite(tip_amount)) / sum(fare_amount) FILTER (isfinite(tip_amount)) AS tip_rate
FROM kept_trips
GROUP BY pickup_year, pickup_month, payment_type
