"""Readers for the study's tables and their raw source files."""
