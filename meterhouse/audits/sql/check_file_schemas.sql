WITH files AS (
    SELECT file_path, coalesce(list_distinct(column_names), []) AS names,
           lag(coalesce(list_distinct(column_names), []))
               OVER (ORDER BY src_year, src_month, revision, file_path) AS earlier,
           ['tpep_pickup_datetime', 'tpep_dropoff_datetime', 'PULocationID', 'DOLocationID',
            'trip_distance', 'fare_amount', 'total_amount', 'passenger_count', 'payment_type'] AS required
    FROM source_files
),
lists AS (
    SELECT file_path, earlier IS NOT NULL AS has_earlier,
           list_sort(list_filter(required, lambda name: NOT list_contains(names, name))) AS missing_names,
           list_sort(list_filter(names, lambda name: NOT list_contains(earlier, name))) AS added_names,
           list_sort(list_filter(earlier, lambda name: NOT list_contains(names, name))) AS dropped_names
    FROM files
)
SELECT file_path, len(missing_names) = 0 AS passed, coalesce(array_to_string(missing_names, ','), '') AS missing,
       CASE WHEN has_earlier THEN coalesce(array_to_string(added_names, ','), '') END AS added,
       CASE WHEN has_earlier THEN coalesce(array_to_string(dropped_names, ','), '') END AS dropped
FROM lists
