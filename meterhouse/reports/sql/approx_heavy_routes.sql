SELECT PULocationID, DOLocationID, count(*) AS est_trips
FROM kept_trips
WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
GROUP BY PULocationID, DOLocationID
QUALIFY 1000 * count(*) >= sum(count(*)) OVER ()
