WITH fares AS (
    SELECT make_date(pickup_year, pickup_month, 1) AS month_start, fare_amount
    FROM kept_trips
    WHERE isfinite(fare_amount)
),
samples AS (
    SELECT month_start, fare_amount, true AS own FROM fares
    UNION ALL
    SELECT (month_start + INTERVAL 1 MONTH)::DATE, fare_amount, false FROM fares
),
curves AS (
    SELECT month_start,
           count(*) FILTER (own) OVER pair AS trip_count,
           count(*) FILTER (NOT own) OVER pair AS prev_count,
           count(*) FILTER (own) OVER (pair ORDER BY fare_amount) AS own_below,
           count(*) FILTER (NOT own) OVER (pair ORDER BY fare_amount) AS prev_below
    FROM samples
    WINDOW pair AS (PARTITION BY month_start)
)
SELECT year(month_start)::INTEGER AS pickup_year, month(month_start)::INTEGER AS pickup_month, trip_count, prev_count,
       max(abs(own_below / trip_count - prev_below / prev_count)) AS drift
FROM curves
WHERE trip_count > 0 AND prev_count > 0
GROUP BY ALL
