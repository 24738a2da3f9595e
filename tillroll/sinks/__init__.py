"""Sinks for plain Parquet, versioned tables, warehouse catalog tables and document collections."""
