"""Input readers and the layered Parquet store that jobs write to."""
