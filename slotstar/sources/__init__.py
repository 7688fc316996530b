"""Readers and writers for Parquet tables, landed text files and workbooks, and databases."""
