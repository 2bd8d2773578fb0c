WITH records AS (
    SELECT src_year, src_month, revision, tpep_pickup_datetime, fare_amount FROM deliveries
    UNION ALL
    SELECT src_year, src_month, 0, tpep_pickup_datetime, fare_amount FROM legacy_trips
),
measured AS (
    SELECT src_year, src_month, revision, count(*) AS n, min(tpep_pickup_datetime) AS first_pickup,
           count(*) FILTER (tpep_pickup_datetime IS NULL) AS n_null, count(*) FILTER (fare_amount < 0) AS n_negative
    FROM records
    GROUP BY ALL
),
judged AS (
    SELECT *,
           ['tpep_pickup_datetime', 'tpep_dropoff_datetime', 'PULocationID', 'DOLocationID',
            'trip_distance', 'fare_amount', 'total_amount', 'passenger_count', 'payment_type'] AS required,
           CASE WHEN list_has_all(column_names, required) IS NOT TRUE THEN 'schema'
                WHEN n IS NULL THEN 'empty'
                WHEN 100 * n_null > n THEN 'null_pickup'
                WHEN 100 * n_negative > 5 * n THEN 'negative_fare' END AS first_error
    FROM source_files LEFT JOIN measured USING (src_year, src_month, revision)
)
SELECT file_path, coalesce(n, 0) AS n_rows, first_error,
       CASE WHEN first_error IN ('schema', 'empty') THEN NULL ELSE n < 100000 END AS low_volume,
       CASE WHEN first_error IS NULL THEN year(first_pickup) <> src_year END AS year_mismatch
FROM judged
