"""Readers and writers for data outside the warehouse: Parquet, CSV and JDBC."""
