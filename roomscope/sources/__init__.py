"""Readers and writers: Parquet tables, versioned report storage, JSON and CSV listings."""
