SELECT month_start, VendorID, payment_type,
       grouping(month_start) = 1 AS all_months,
       grouping(VendorID) = 1 AS all_vendors,
       grouping(payment_type) = 1 AS all_payments,
       count(*) AS trip_count, count(DISTINCT (PULocationID, DOLocationID)) AS n_routes,
       round(sum(total_amount), 2) AS revenue
FROM (SELECT *, make_date(pickup_year, pickup_month, 1) AS month_start FROM kept_trips)
GROUP BY CUBE (month_start, VendorID, payment_type)
HAVING count(*) > 0
