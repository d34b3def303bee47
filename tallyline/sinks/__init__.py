"""Sinks for job results: output folders and text reports."""
