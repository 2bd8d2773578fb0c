-- All raw rows of the current layout. in_force marks those of each month's newest file.
SELECT *, 0 AS revision, true AS is_first,
       NOT EXISTS (FROM trip_reissues r WHERE r.src_year = t.src_year AND r.src_month = t.src_month) AS in_force
FROM trips t
UNION ALL BY NAME
SELECT *, false AS is_first, revision = max(revision) OVER (PARTITION BY src_year, src_month) AS in_force
FROM trip_reissues
