SELECT DISTINCT VendorID AS vendor_id,
       CASE VendorID WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'VeriFone Inc' ELSE 'Unknown' END
           AS vendor_name
FROM kept_trips
