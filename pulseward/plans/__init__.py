"""Batch jobs that connect sources, operators and models, and write results and reports."""
