"""Sources for Parquet tables, topics and databases, and decoders that produce typed rows."""
