-- Relax one leg at a time until nothing improves. A cost is a list of seconds and legs, compared in that order.
WITH RECURSIVE legs AS MATERIALIZED (
    SELECT PULocationID AS source, DOLocationID AS target,
           list_sort(list(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime)))[(count(*) + 1) // 2]
               AS seconds
    FROM kept_trips
    WHERE PULocationID <> DOLocationID
    GROUP BY PULocationID, DOLocationID
    HAVING count(*) >= 3
),
best (from_zone, to_zone, cost) USING KEY (from_zone, to_zone) AS (
    SELECT source, target, [seconds, 1] FROM legs
    UNION ALL
    SELECT offers.*
    FROM (
        SELECT from_zone, target AS to_zone, min([cost[1] + seconds, cost[2] + 1]) AS cost
        FROM best JOIN legs ON source = best.to_zone AND target <> from_zone
        GROUP BY from_zone, target
    ) offers
    LEFT JOIN recurring.best known USING (from_zone, to_zone)
    WHERE known.cost IS NULL OR offers.cost < known.cost
)
SELECT from_zone, to_zone, cost[1] AS total_seconds, cost[2]::INTEGER AS n_legs FROM best
