"""Conversion of zone capacity factors into the market model's hourly plant input."""
