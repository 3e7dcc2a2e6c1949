"""Readers and writers: CSV exports, Parquet tables, the authorization bus."""
