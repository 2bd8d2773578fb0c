SELECT pickup_year, pickup_month, VendorID, count(*) AS n_checked,
       count(*) FILTER (gap > 0.005) AS n_over, count(*) FILTER (gap < -0.005) AS n_under,
       coalesce(round(sum(abs(gap)) FILTER (abs(gap) > 0.005), 2), 0) AS gap_amount
FROM (
    SELECT *, total_amount - (
        fare_amount + coalesce(tip_amount, 0) + coalesce(surcharge_amount, 0) + coalesce(tolls_amount, 0)
    ) AS gap
    FROM kept_trips
)
WHERE isfinite(gap)
GROUP BY ALL
