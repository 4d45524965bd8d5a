"""Ingestion of a study's existing files into a data directory."""
