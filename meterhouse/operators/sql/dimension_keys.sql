-- Each kept row of every file four times: once with its key in each dimension.
SELECT 'dim_date' AS dimension, is_first, in_force, tpep_pickup_datetime AS pickup_datetime FROM kept_deliveries
UNION ALL BY NAME
SELECT 'dim_payment' AS dimension, is_first, in_force, payment_type FROM kept_deliveries
UNION ALL BY NAME
SELECT 'dim_vendor' AS dimension, is_first, in_force, VendorID AS vendor_id FROM kept_deliveries
UNION ALL BY NAME
SELECT 'dim_location' AS dimension, is_first, in_force,
       PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id
FROM kept_deliveries
