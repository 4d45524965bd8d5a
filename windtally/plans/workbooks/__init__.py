"""Ingestion of study data from Excel workbooks."""
