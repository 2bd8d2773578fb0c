SELECT src_year, src_month, VendorID, reason, count(*) AS n_rows, count(*) / max(sent) AS row_share
FROM (
    SELECT *, unnest(faults) AS reason
    FROM (SELECT *, count(*) OVER (PARTITION BY src_year, src_month, VendorID) AS sent FROM trip_faults)
)
GROUP BY ALL
