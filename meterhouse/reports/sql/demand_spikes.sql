WITH taken AS (SELECT * FROM kept_trips WHERE PULocationID IS NOT NULL),
dates AS (SELECT pickup_weekday, count(DISTINCT tpep_pickup_datetime::DATE) AS n_dates FROM taken GROUP BY ALL),
usual AS (SELECT PULocationID, pickup_weekday, pickup_hour, count(*) AS all_weeks FROM taken GROUP BY ALL),
hours AS (
    SELECT PULocationID, date_trunc('hour', tpep_pickup_datetime) AS hour_start,
           count(*) AS trip_count, all_weeks / n_dates AS expected
    FROM taken JOIN usual USING (PULocationID, pickup_weekday, pickup_hour) JOIN dates USING (pickup_weekday)
    GROUP BY ALL
)
SELECT *, (row_number() OVER (ORDER BY trip_count - expected DESC, hour_start, PULocationID))::INTEGER AS spike_rank
FROM hours
QUALIFY spike_rank <= 100
