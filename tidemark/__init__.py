"""Decide which uploaded files to load next, as Spark DataFrame jobs."""
