SELECT location_id, count(*) FILTER (is_pickup) AS departures, count(*) FILTER (NOT is_pickup) AS arrivals,
       min(seen) AS first_seen, max(seen) AS last_seen
FROM (
    SELECT PULocationID AS location_id, tpep_pickup_datetime AS seen, true AS is_pickup FROM kept_trips
    UNION ALL
    SELECT DOLocationID, tpep_dropoff_datetime, false FROM kept_trips
)
WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM zones)
GROUP BY location_id
