"""Validation and calibration of modelled profiles against measurements."""
