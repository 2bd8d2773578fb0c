SELECT dimension, pickup_datetime, payment_type, vendor_id, pickup_location_id, dropoff_location_id,
       sum(CASE WHEN dimension <> 'dim_date' THEN 1 END)::BIGINT AS fact_rows
FROM dimension_keys
WHERE is_first
GROUP BY ALL
