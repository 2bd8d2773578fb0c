SELECT pickup_weekday, if(mean < 1e15, round(mean::DECIMAL(38, 10), 2)::DOUBLE, mean) AS avg_fare
FROM (SELECT pickup_weekday, avg(fare_amount) AS mean FROM kept_trips GROUP BY ALL)
ORDER BY ALL
