"""Change data capture (CDC) processing on Spark: decode, enrich, apply, archive, replay and monitor change logs."""

__version__ = "0.1.0"
