WITH verdicts AS (
    SELECT src_year, src_month, count(*) AS raw_rows,
           CASE WHEN 100 * count(*) FILTER (tpep_pickup_datetime IS NULL) > count(*) THEN 'null_pickup'
                WHEN 100 * count(*) FILTER (fare_amount < 0) > 5 * count(*) THEN 'negative_fare'
                ELSE 'loaded' END AS status
    FROM trips
    GROUP BY ALL
)
SELECT src_year, src_month, raw_rows, status,
       count(tpep_pickup_datetime) FILTER (status = 'loaded') AS fact_rows,
       count(DISTINCT tpep_pickup_datetime) FILTER (status = 'loaded') AS date_rows
FROM verdicts LEFT JOIN kept_trips USING (src_year, src_month)
GROUP BY ALL
