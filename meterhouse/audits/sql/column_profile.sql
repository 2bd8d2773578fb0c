WITH cells AS (
    SELECT src_year, src_month, column_name, nullif(cell, 'NaN'::DOUBLE) + 0 AS value,
           CASE column_name WHEN 'PULocationID' THEN origin WHEN 'DOLocationID' THEN destination END AS exact_id
    FROM (SELECT *, PULocationID AS origin, DOLocationID AS destination FROM trips)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        VendorID, passenger_count, trip_distance, PULocationID, DOLocationID, payment_type,
        fare_amount, tip_amount, total_amount
    ))
)
SELECT src_year, src_month, column_name, count(*) AS n_rows, count(*) - count(value) AS n_missing,
       count(*) FILTER (value = 0) AS n_zero, count(*) FILTER (value < 0) AS n_negative,
       count(DISTINCT (value, exact_id)) FILTER (value IS NOT NULL) AS n_distinct,
       min(value) AS min_value, max(value) AS max_value
FROM cells
GROUP BY ALL
