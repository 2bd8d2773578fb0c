WITH months AS (
    SELECT src_year, src_month, count(*) AS n,
           100 * count(*) FILTER (tpep_pickup_datetime IS NULL) / count(*) AS null_percent,
           100 * count(*) FILTER (fare_amount < 0) / count(*) AS negative_percent,
           year(min(tpep_pickup_datetime)) AS first_year
    FROM trips
    GROUP BY ALL
)
SELECT src_year, src_month, check_name, severity, observed::DOUBLE AS observed, threshold::DOUBLE AS threshold, passed
FROM (
    SELECT src_year, src_month, 'not_empty', 'error', n, 0, n > 0 FROM months
    UNION ALL SELECT src_year, src_month, 'min_rows', 'warning', n, 100000, n >= 100000 FROM months
    UNION ALL SELECT src_year, src_month, 'null_pickup', 'error', null_percent, 1, null_percent <= 1 FROM months
    UNION ALL
    SELECT src_year, src_month, 'negative_fare', 'error', negative_percent, 5, negative_percent <= 5 FROM months
    UNION ALL
    SELECT src_year, src_month, 'pickup_year', 'warning', first_year, src_year, (first_year = src_year) IS TRUE
    FROM months
) checks (src_year, src_month, check_name, severity, observed, threshold, passed)
