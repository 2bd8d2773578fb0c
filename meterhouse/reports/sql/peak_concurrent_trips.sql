WITH changes AS (
    SELECT tpep_pickup_datetime AS instant, 1 AS change FROM kept_trips
    UNION ALL
    SELECT tpep_dropoff_datetime, -1 FROM kept_trips
    UNION ALL
    SELECT unnest(generate_series(min(tpep_pickup_datetime)::DATE, max(tpep_dropoff_datetime), INTERVAL 1 DAY)), 0
    FROM kept_trips
),
levels AS (SELECT instant, sum(sum(change)) OVER (ORDER BY instant) AS under_way FROM changes GROUP BY instant)
SELECT instant::DATE AS service_date, under_way::BIGINT AS peak_trips, instant AS peak_at
FROM levels
WHERE under_way > 0
QUALIFY row_number() OVER (PARTITION BY service_date ORDER BY under_way DESC, instant) = 1
