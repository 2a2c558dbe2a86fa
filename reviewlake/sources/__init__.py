"""Readers and writers for JSON Lines, CSV, Parquet layers, snapshot tables and the catalog."""
