"""Batch jobs that run plans and write the results to a warehouse."""
