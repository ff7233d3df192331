"""Parquet tables with idempotent, atomic writes that tolerate batch retries and job failures."""
