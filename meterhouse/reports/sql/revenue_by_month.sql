SELECT pickup_month, round(sum(total_amount), 2) AS revenue
FROM kept_trips
GROUP BY ALL
ORDER BY ALL
