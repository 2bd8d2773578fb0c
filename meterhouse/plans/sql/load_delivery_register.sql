WITH records AS (
    SELECT src_year, src_month, revision, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff,
           fare_amount, trip_distance, total_amount
    FROM deliveries
    UNION ALL
    SELECT src_year, src_month, 0, tpep_pickup_datetime, tpep_dropoff_datetime, fare_amount, trip_distance, total_amount
    FROM legacy_trips
),
measured AS (
    SELECT src_year, src_month, revision, count(*) AS n,
           count(*) FILTER (pickup IS NULL) AS n_null, count(*) FILTER (fare_amount < 0) AS n_negative,
           count(*) FILTER (is_kept) AS n_kept, round(sum(total_amount) FILTER (is_kept), 2) AS kept_revenue
    FROM (
        SELECT *, fare_amount > 0 AND trip_distance > 0 AND dropoff > pickup
                  AND year(pickup) = src_year AND month(pickup) = src_month AS is_kept
        FROM records
    )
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
),
compared AS (
    SELECT *,
           max(revision) FILTER (first_error IS NULL) OVER (
               PARTITION BY src_year, src_month ORDER BY received_at, file_path
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS newest_before,
           max(revision) FILTER (first_error IS NULL) OVER (PARTITION BY src_year, src_month) AS newest
    FROM judged
)
SELECT file_path, coalesce(first_error, if(revision <= newest_before, 'outdated', 'loaded')) AS outcome,
       outcome = 'loaded' AND revision = newest AS in_force,
       if(in_force, n_kept, 0) AS fact_rows, if(in_force, kept_revenue, NULL) AS revenue
FROM compared
