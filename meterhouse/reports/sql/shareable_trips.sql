SELECT pickup_year, pickup_month, PULocationID, count(*) AS trip_count,
       count(*) FILTER (partners > 0) AS shareable_trips, sum(partners)::BIGINT AS partner_total
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY PULocationID, DOLocationID ORDER BY tpep_pickup_datetime
        RANGE BETWEEN INTERVAL 300 SECONDS PRECEDING AND INTERVAL 300 SECONDS FOLLOWING
    ) - 1 AS partners
    FROM kept_trips
    WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
)
GROUP BY ALL
