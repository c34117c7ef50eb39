"""Reading and writing the lake: partitioned tables, raw files, the catalog."""
