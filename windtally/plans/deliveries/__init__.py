"""Conversion of delivered capacity-factor files into the market model's input files."""
