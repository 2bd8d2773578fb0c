SELECT dimension, pickup_datetime, payment_type, vendor_id, pickup_location_id, dropoff_location_id,
       NOT bool_or(is_first) AS added
FROM dimension_keys
GROUP BY ALL
