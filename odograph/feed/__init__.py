"""Data quality reports for the GPS feed: invalid, duplicate, late and misfiled data."""
