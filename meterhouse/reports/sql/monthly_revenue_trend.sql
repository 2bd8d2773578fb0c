WITH months AS (
    SELECT pickup_year, pickup_month, 12 * pickup_year + pickup_month AS number,
           count(*) AS trip_count, round(sum(total_amount), 2) AS revenue
    FROM kept_trips
    GROUP BY ALL
)
SELECT m.pickup_year, m.pickup_month, m.trip_count, m.revenue,
       m.revenue / nullif(month_ago.revenue, 0) AS vs_prev_month,
       m.revenue / nullif(year_ago.revenue, 0) AS vs_prev_year,
       sum(m.revenue) OVER (PARTITION BY m.pickup_year ORDER BY m.pickup_month) AS ytd_revenue
FROM months m
LEFT JOIN months month_ago ON month_ago.number = m.number - 1
LEFT JOIN months year_ago ON year_ago.number = m.number - 12
