SELECT table_name, n_rows AS rows_before, n_rows AS rows_after FROM warehouse_sizes
