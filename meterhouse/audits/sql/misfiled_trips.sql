SELECT src_year, src_month, pickup_year, pickup_month,
       12 * (src_year - pickup_year) + src_month - pickup_month AS months_late,
       count(*) AS n_rows, count(*) FILTER (len(faults) = 1) AS n_sound,
       round(sum(total_amount) FILTER (len(faults) = 1), 2) AS revenue
FROM (
    SELECT *, year(tpep_pickup_datetime)::INTEGER AS pickup_year, month(tpep_pickup_datetime)::INTEGER AS pickup_month
    FROM trip_faults
    WHERE list_contains(faults, 'wrong_month')
)
GROUP BY ALL
