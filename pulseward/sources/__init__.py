"""Readers and writers for the archive, CSV directories, Parquet tables and the result database."""
