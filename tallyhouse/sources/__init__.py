"""Readers and writers for delimited text, Parquet tables, versioned outputs and file directories."""
