"""Sinks for Parquet tables, topics, databases, external stores and custom writers."""
