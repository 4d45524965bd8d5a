"""Batch jobs, grouped by domain.

Each job is a function that takes a Spark session and a data directory and returns a DataFrame.
Jobs that write output take ``out_dir``; see ``windtally.sinks.output`` for the layout.
"""
