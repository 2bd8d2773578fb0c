WITH times AS (SELECT DISTINCT VendorID, date_trunc('second', tpep_pickup_datetime) AS silent_from FROM kept_trips),
gaps AS (
    SELECT *, lead(silent_from) OVER (PARTITION BY VendorID ORDER BY silent_from) AS silent_until,
           date_diff('second', silent_from, silent_until) AS gap_seconds
    FROM times
)
SELECT VendorID, (row_number() OVER (PARTITION BY VendorID ORDER BY gap_seconds DESC, silent_from))::INTEGER AS gap_rank,
       silent_from, silent_until, gap_seconds
FROM gaps
WHERE silent_until IS NOT NULL
QUALIFY gap_rank <= 10
