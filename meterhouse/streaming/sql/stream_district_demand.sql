SELECT time_bucket(INTERVAL 15 MINUTES, tpep_pickup_datetime) - to_minutes(earlier) AS period_start, district,
       count(*) AS trip_count, round(sum(total_amount), 2) AS revenue
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM kept_trips)
LEFT JOIN zones ON location_id = PULocationID
GROUP BY ALL
