SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID,
       fare_amount, tip_amount, total_amount, revision
FROM kept_deliveries
QUALIFY row_number() OVER (
    PARTITION BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID
    ORDER BY revision DESC, total_amount DESC NULLS LAST, fare_amount DESC, tip_amount DESC NULLS LAST
) = 1
