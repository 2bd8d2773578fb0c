SELECT DISTINCT payment_type FROM kept_trips
