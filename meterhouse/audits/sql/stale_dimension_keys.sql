SELECT * EXCLUDE (is_first, in_force) FROM dimension_keys
EXCEPT
SELECT * EXCLUDE (is_first, in_force) FROM dimension_keys WHERE in_force
