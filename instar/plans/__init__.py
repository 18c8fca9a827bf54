"""Batch jobs that read one layer and write the next."""
