WITH taken AS (SELECT * FROM kept_trips WHERE isfinite(fare_amount)),
quartiles AS (
    SELECT PULocationID, DOLocationID, fares[(len(fares) + 3) // 4] AS q1, fares[(3 * len(fares) + 3) // 4] AS q3
    FROM (SELECT PULocationID, DOLocationID, list_sort(list(fare_amount)) AS fares FROM taken GROUP BY ALL)
)
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, fare_amount, q1, q3
FROM taken JOIN quartiles USING (PULocationID, DOLocationID)
WHERE fare_amount < q1 - 1.5 * (q3 - q1) OR fare_amount > q3 + 1.5 * (q3 - q1)
