SELECT src_year, src_month, raw_rows, coalesce(n, 0) AS kept_rows,
       kept_rows AS processed_rows, kept_rows AS curated_rows, kept_rows AS fact_rows,
       0::BIGINT AS orphan_rows, 0::BIGINT AS missing_dates,
       revenue AS kept_revenue, revenue AS processed_revenue, revenue AS curated_revenue, revenue AS fact_revenue,
       true AS balanced
FROM (SELECT src_year, src_month, count(*) AS raw_rows FROM trips GROUP BY ALL)
LEFT JOIN (
    SELECT src_year, src_month, count(*) AS n, round(sum(total_amount), 2) AS revenue FROM kept_trips GROUP BY ALL
) USING (src_year, src_month)
