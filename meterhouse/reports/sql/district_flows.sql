SELECT origin.district AS pickup_district, target.district AS dropoff_district, count(*) AS trip_count,
       count(*) / sum(count(*)) OVER (PARTITION BY origin.district) AS origin_share,
       round(sum(total_amount), 2) AS revenue
FROM kept_trips
LEFT JOIN zones origin ON origin.location_id = PULocationID
LEFT JOIN zones target ON target.location_id = DOLocationID
GROUP BY origin.district, target.district
