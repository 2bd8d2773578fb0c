-- The number of rows in each table of a warehouse that holds all first files.
SELECT 'fact_trip' AS table_name, count(*) AS n_rows FROM kept_trips
UNION ALL SELECT 'dim_date', count(*) FROM (SELECT DISTINCT tpep_pickup_datetime FROM kept_trips)
UNION ALL SELECT 'dim_payment', count(*) FROM (SELECT DISTINCT payment_type FROM kept_trips)
UNION ALL SELECT 'dim_vendor', count(*) FROM (SELECT DISTINCT VendorID FROM kept_trips)
UNION ALL SELECT 'dim_location', count(*) FROM (SELECT DISTINCT PULocationID, DOLocationID FROM kept_trips)
