"""Readers and writers for CSV and Parquet exports, stored tables and relational databases."""
