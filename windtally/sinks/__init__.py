"""Output writers: partitioned tables, CSV exports for users and the model, and merged tables."""
