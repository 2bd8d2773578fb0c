SELECT * EXCLUDE (faults), array_to_string(faults, ',') AS reasons
FROM trip_faults
WHERE len(faults) > 0
