"""Declarative pipeline definitions: steps, flows, routing rules, backfills and job files."""
