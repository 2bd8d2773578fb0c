WITH files AS (
    SELECT src_year, src_month, revision, is_first, coalesce(n, 0) AS trip_count, coalesce(amount, 0) AS revenue
    FROM (SELECT DISTINCT src_year, src_month, revision, is_first FROM deliveries)
    LEFT JOIN (
        SELECT src_year, src_month, revision, is_first, count(*) AS n, round(sum(total_amount), 2) AS amount
        FROM kept_deliveries GROUP BY ALL
    ) USING (src_year, src_month, revision, is_first)
)
SELECT src_year, src_month, revision, trip_count, revenue,
       trip_count - lag(trip_count, 1, 0) OVER versions AS trip_change,
       round(revenue - lag(revenue, 1, 0) OVER versions, 2) AS revenue_change
FROM files
WINDOW versions AS (PARTITION BY src_year, src_month ORDER BY is_first DESC, revision)
QUALIFY NOT is_first
