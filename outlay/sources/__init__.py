"""I/O for Parquet, CSV, GeoJSON, incrementally written tables and shared scratch space."""
