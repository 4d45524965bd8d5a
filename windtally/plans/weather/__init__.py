"""Exploratory analysis of weather scenarios, upstream of the market model."""
