SELECT *, CASE WHEN 100 * n_null_pickup > n_rows THEN 'null_pickup'
               WHEN 100 * n_negative_fare > 5 * n_rows THEN 'negative_fare'
               ELSE 'ok' END AS status
FROM (
    SELECT src_year, src_month, count(*) AS n_rows,
           count(*) FILTER (tpep_pickup_datetime IS NULL) AS n_null_pickup,
           count(*) FILTER (fare_amount < 0) AS n_negative_fare,
           min(tpep_pickup_datetime) AS first_pickup
    FROM trips
    GROUP BY ALL
)
