SELECT pickup_year, pickup_month,
       (row_number() OVER (in_month ORDER BY count(*) DESC, PULocationID, DOLocationID))::INTEGER AS route_rank,
       PULocationID, DOLocationID, count(*) AS trip_count, count(*) / sum(count(*)) OVER in_month AS trip_share,
       round(sum(total_amount), 2) AS revenue
FROM kept_trips
WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
GROUP BY pickup_year, pickup_month, PULocationID, DOLocationID
WINDOW in_month AS (PARTITION BY pickup_year, pickup_month)
QUALIFY route_rank <= 10
