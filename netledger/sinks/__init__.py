"""Writers for date-partitioned tables, CSV snapshots, whole files and relational databases."""
