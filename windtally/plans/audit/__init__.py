"""Completeness and plausibility checks for the market model's results."""
