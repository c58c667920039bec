"""Read extracts from Parquet tables and CSV files, and write tables to folders and databases."""
