"""Variation in lifetime plant earnings across weather scenarios."""
