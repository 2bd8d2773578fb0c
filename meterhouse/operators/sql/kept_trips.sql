-- The rows of each month's first file that pass cleaning.
SELECT * FROM kept_deliveries WHERE is_first
