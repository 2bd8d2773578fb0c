SELECT CASE VendorID WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'VeriFone Inc' ELSE 'Unknown' END
           AS vendor_name,
       count(*) AS trip_count
FROM kept_trips
WHERE VendorID IS NOT NULL
GROUP BY ALL
ORDER BY trip_count DESC, vendor_name
