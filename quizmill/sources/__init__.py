"""Readers and writers for directory trees, Parquet tables, the bank and relational databases."""
