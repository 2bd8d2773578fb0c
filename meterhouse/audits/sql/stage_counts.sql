SELECT src_year, src_month, count(*) AS raw_rows,
       count(*) FILTER (passed >= 1) AS after_fare,
       count(*) FILTER (passed >= 2) AS after_distance,
       count(*) FILTER (passed >= 3) AS after_pickup,
       count(*) FILTER (passed >= 4) AS after_dropoff,
       count(*) FILTER (passed >= 5) AS after_order,
       count(*) FILTER (passed >= 6) AS after_year,
       count(*) FILTER (passed >= 7) AS kept_rows
FROM (
    SELECT src_year, src_month,
           CASE WHEN (fare_amount > 0) IS NOT TRUE THEN 0
                WHEN (trip_distance > 0) IS NOT TRUE THEN 1
                WHEN tpep_pickup_datetime IS NULL THEN 2
                WHEN tpep_dropoff_datetime IS NULL THEN 3
                WHEN tpep_dropoff_datetime <= tpep_pickup_datetime THEN 4
                WHEN year(tpep_pickup_datetime) <> src_year THEN 5
                WHEN month(tpep_pickup_datetime) <> src_month THEN 6
                ELSE 7 END AS passed
    FROM trips
)
GROUP BY ALL
