"""Models trained on the reviews. Persisted models are stored as plain Parquet tables."""
