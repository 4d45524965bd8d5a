"""Final hourly prices and their distributions."""
