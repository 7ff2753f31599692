"""Sources: Parquet extracts, JDBC tables, exported CSV files and their lines."""
