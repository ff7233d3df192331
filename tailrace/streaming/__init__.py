"""Structured Streaming applications: flow hosts, the archiver, the router and progress trackers."""
