"""Vendor scorecard query in Spark SQL, for use with :meth:`meterhouse.Warehouse.sql`."""

# Trips and revenue per month, vendor and payment type. The fact table is aggregated before joining.
# Dimension joins use null-safe equality (<=>) because null is a valid key in each dimension.
VENDOR_SCORECARD = """
    WITH route_use AS (
        SELECT pickup_year, pickup_month, VendorID, payment_type, PULocationID, DOLocationID,
               count(*) AS trips, sum(total_amount) AS amount
        FROM fact_trip
        GROUP BY ALL
    ),
    calendar AS (
        SELECT year(pickup_datetime) AS pickup_year, pickup_month,
               count(DISTINCT day(pickup_datetime)) AS service_days
        FROM dim_date
        GROUP BY ALL
    )
    SELECT pickup_year, pickup_month, v.vendor_name, p.payment_type,
           sum(trips) AS trip_count,
           sum(trips) / max(service_days) AS trips_per_day,
           sum(if(l.pickup_location_id = l.dropoff_location_id, trips, 0)) AS same_zone_trips,
           round(round(sum(amount), 6), 2) AS revenue
    FROM route_use r
    JOIN dim_vendor v ON r.VendorID <=> v.vendor_id
    JOIN dim_payment p ON r.payment_type <=> p.payment_type
    JOIN dim_location l ON r.PULocationID <=> l.pickup_location_id AND r.DOLocationID <=> l.dropoff_location_id
    JOIN calendar USING (pickup_year, pickup_month)
    GROUP BY ALL
"""
