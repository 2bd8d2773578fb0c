WITH hours AS (
    SELECT location_id, date_trunc('hour', moment) AS hour_start,
           count(*) FILTER (leaves) AS departures, count(*) FILTER (NOT leaves) AS arrivals
    FROM (
        SELECT PULocationID AS location_id, tpep_pickup_datetime AS moment, true AS leaves FROM kept_trips
        UNION ALL
        SELECT DOLocationID, tpep_dropoff_datetime, false FROM kept_trips
    )
    WHERE location_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, arrivals - departures AS net_flow,
       (sum(net_flow) OVER (PARTITION BY location_id, hour_start::DATE ORDER BY hour_start))::BIGINT AS day_balance
FROM hours
