"""Processing of the market model's raw result files and archives into prices and profits."""
