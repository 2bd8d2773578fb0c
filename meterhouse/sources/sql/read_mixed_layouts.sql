SELECT *, 'current' AS layout FROM trips
UNION ALL BY NAME
SELECT * REPLACE (
    CASE WHEN try_cast(VendorID AS INTEGER) = VendorID THEN try_cast(VendorID AS INTEGER) END AS VendorID,
    CASE WHEN try_cast(payment_type AS INTEGER) = payment_type THEN try_cast(payment_type AS INTEGER) END AS payment_type,
    CASE WHEN try_cast(rate_code AS INTEGER) = rate_code THEN try_cast(rate_code AS INTEGER) END AS rate_code,
    CASE WHEN try_cast(passenger_count AS INTEGER) = passenger_count THEN try_cast(passenger_count AS INTEGER) END
        AS passenger_count
), 'legacy' AS layout
FROM legacy_trips
