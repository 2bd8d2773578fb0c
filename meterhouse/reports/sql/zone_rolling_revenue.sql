WITH taken AS (SELECT *, tpep_pickup_datetime::DATE AS pickup_date FROM kept_trips WHERE PULocationID IS NOT NULL),
calendar AS (
    SELECT PULocationID, unnest(generate_series(first_date, last_date, INTERVAL 1 DAY))::DATE AS pickup_date
    FROM (
        SELECT DISTINCT PULocationID, min(pickup_date) OVER () AS first_date, max(pickup_date) OVER () AS last_date
        FROM taken
    )
),
daily AS (
    SELECT PULocationID, pickup_date, count(fare_amount) AS trip_count,
           coalesce(sum(total_amount) FILTER (isfinite(total_amount)), 0) AS amount
    FROM calendar LEFT JOIN taken USING (PULocationID, pickup_date)
    GROUP BY ALL
)
SELECT PULocationID, pickup_date, trip_count, round(amount, 2) AS revenue,
       (sum(trip_count) OVER week)::BIGINT AS trips_7d, round(sum(amount) OVER week, 2) AS revenue_7d
FROM daily
WINDOW week AS (PARTITION BY PULocationID ORDER BY pickup_date ROWS 6 PRECEDING)
