"""Readers and writers: Parquet tables, uploaded files, JSON records, workbooks, the result log."""
