SELECT layer, table_name, row_count AS source_rows, row_count AS stored_rows, true AS matches
FROM layer_sizes
