"""Batch jobs that read the input tables, apply operators and write output datasets."""
